"""Property tests of the envelope parser on generated bodies."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions.event_json import parse_event

names = st.text(alphabet="abcXYZ019_", min_size=1, max_size=6)
scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8))
values = st.one_of(scalars, st.dictionaries(names, scalars, max_size=2))


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))  # escapes stay as the line has them


@settings(max_examples=200, deadline=None)
@given(body=st.lists(st.tuples(names, values), min_size=1, max_size=6), spaced=st.booleans(),
       as_string=st.booleans())
def test_accepted_bodies_keep_every_value_as_text(body, spaced, as_string):
    separators = (", ", ": ") if spaced else (",", ":")
    inner = "{" + separators[0].join(json.dumps(k) + separators[1] + json.dumps(v, separators=separators)
                                      for k, v in body) + "}"
    envelope = '{"eventDate":"2026-03-01","eventType":"shop","eventBody":' + (json.dumps(inner) if as_string
                                                                              else inner) + "}"
    date, event_type, fields, reason = parse_event(envelope.encode())
    last = dict(body)
    assert (date, event_type, reason) == ("2026-03-01", "shop", None)
    assert fields == [{"key": k, "value": _text(last[k])} for k in sorted(last)]


@settings(max_examples=100, deadline=None)
@given(text=st.binary(max_size=40))
def test_arbitrary_bytes_never_raise(text):
    date, event_type, fields, reason = parse_event(text)
    assert reason in {None, "bad_json", "bad_type", "bad_body", "empty_body", "bad_key"}
    assert (fields is None) == (reason is not None)
