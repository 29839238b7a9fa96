"""Main text of web pages by a linear-chain conditional random field.

A page is cut into its leaf blocks: runs of text without a block-level tag between them.  Each block is described by the
tags and the class words of its ancestors and by its text; the field gives each block a score for being main text and
each pair of neighbours a score for staying or changing, and Viterbi decoding picks the best labels for the whole page.
The weights are trained on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled_pages import labelled_pages
from ledgerline.llm.words import slices

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*+)?(?<!<))")
_TAG_REST = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")

#: Tags that do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())

#: Tags whose content is no text of the page.
HIDDEN = frozenset("script style template noscript svg".split())

#: Tags without content, and tags that a following one of the same kind closes.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

ITERATIONS = 200
RATE = 0.3
PENALTY = 1e-3


class Block(NamedTuple):
    """A leaf block: its text, how many of its characters are in links, and its ancestors' tags and class words."""

    text: str
    linked: int
    path: tuple[str, ...]
    main: bool


def _markup(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Comments, declarations and tags in order: begin, end, "/" of a closing tag, name in lower case, attributes.

    Every character is looked at a fixed number of times.  A tag whose quotes never close ends at the next ``>``, and so do all
    tags behind it; one that does not end at all takes the rest of the page.
    """
    at, quotes_close = 0, True
    while found := _MARKUP.search(html, at):
        if found[1]:
            close = html.find("-->", found.end())
            at = close + 3 if close >= 0 else len(html)
        else:
            rest = _TAG_REST.match(html, found.end()) if found[3] and quotes_close else None
            if rest:
                at = rest.end()
            else:
                quotes_close = quotes_close and not found[3]
                at = html.find(">", found.end()) + 1 or len(html)
        yield found.start(), at, found[2] or "", (found[3] or "").lower(), html[found.end():at - 1]
        if found[3] and not found[2] and found[3].lower() in HIDDEN:
            end = re.compile(f"</{re.escape(found[3])}", re.I).search(html, at)
            at = end.start() if end else len(html)
            yield at, at, "", "", ""


def leaf_blocks(html: str) -> Iterator[Block]:
    """The leaf blocks of a page in order, with character references decoded and white space made single spaces."""
    at, parts, linked, in_link = 0, [], 0, False
    stack: list[tuple[str, tuple[str, ...], bool]] = [("", (), False)]
    opened: Counter[str] = Counter()

    def block() -> Iterator[Block]:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            yield Block(text, min(linked, len(text)), *stack[-1][1:])

    hidden = False
    for begin, end, closing, name, attributes in [*_markup(html), (len(html), len(html), "", "", "")]:
        text = "" if hidden else html[at:begin]
        if text:
            parts.append(text)
            linked += len(text) * in_link
        at, hidden = end, False
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = not closing
            continue
        yield from block()
        parts, linked, in_link = [], 0, False
        if closing:
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
        elif name in HIDDEN:
            hidden = True
        elif name not in EMPTY:
            if name in SELF_CLOSING and stack[-1][0] == name or stack[-1][0] == "p":
                opened[stack.pop()[0]] -= 1
            names = " ".join(filter(None, (x for m in _NAMED.finditer(attributes) for x in m.groups()))).lower()
            own = (f"tag={name}", *(f"class={w}" for w in _NAME_WORD.findall(names)))
            stack.append((name, tuple(dict.fromkeys(stack[-1][1] + own)), bool(re.search(r"\bmain\b(?!=)", attributes))
                          and not names))
            opened[name] += 1
    yield from block()


def _text_features(block: Block) -> tuple[str, ...]:
    text, n = block.text, len(block.text)
    return (f"size={n.bit_length()}", f"links={4 * block.linked // n}", f"end={text[-1] in '.!?:»”'}",
            f"stops={min(text.count('. '), 3)}", f"rights={'©' in text}", "bias")


def _viterbi(emissions: list[float], moves: list[list[float]]) -> list[bool]:
    """The best sequence of labels; ``emissions`` are the scores of label 1, label 0 has none."""
    paths, no, yes = [], 0.0, emissions[0]
    for score in emissions[1:]:
        from_no, from_yes = no + moves[0][0] >= yes + moves[1][0], no + moves[0][1] > yes + moves[1][1]
        paths.append((not from_no, not from_yes))
        no, yes = max(no + moves[0][0], yes + moves[1][0]), max(no + moves[0][1], yes + moves[1][1]) + score
    labels = [yes > no]
    for path in reversed(paths):
        labels.append(path[labels[-1]])
    return labels[::-1]


@dataclass
class MainTextModel:
    """Weights of block features, and scores of moving from label to label."""

    weights: dict[str, float]
    moves: list[list[float]]
    _paths: dict[tuple[str, ...], float] = field(default_factory=dict)

    def _emission(self, block: Block) -> float:
        if block.path not in self._paths:
            if len(self._paths) > 100_000:
                self._paths.clear()
            self._paths[block.path] = sum(self.weights.get(f, 0.0) for f in block.path)
        return self._paths[block.path] + sum(self.weights.get(f, 0.0) for f in _text_features(block))

    def main_text(self, html: str | None) -> str:
        """The blocks labelled main text, one a line."""
        blocks = list(leaf_blocks(html or ""))
        if not blocks:
            return ""
        labels = _viterbi([self._emission(b) for b in blocks], self.moves)
        return "\n".join(b.text for b, label in zip(blocks, labels) if label)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train_main_text(pages: list[str]) -> MainTextModel:
    """Fit the field to pages whose main blocks carry the attribute ``main``, by gradient ascent on the likelihood."""
    sequences = [list(leaf_blocks(page)) for page in pages]
    numbers: dict[str, int] = {}
    longest = max(map(len, sequences))
    truth, real = (np.zeros((len(pages), longest), int) for _ in range(2))
    cells, features = [], []
    for i, blocks in enumerate(sequences):
        for t, block in enumerate(blocks):
            truth[i, t], real[i, t] = block.main, 1
            own = [numbers.setdefault(f, len(numbers)) for f in (*block.path, *_text_features(block))]
            cells += [i * longest + t] * len(own)
            features += own
    cells, features = np.array(cells), np.array(features)
    weights, moves = np.zeros(len(numbers)), np.zeros((2, 2))
    seen_w, seen_m = np.full(len(numbers), 1e-8), np.full((2, 2), 1e-8)
    pairs = real[:, 1:]
    observed = np.zeros((2, 2))
    np.add.at(observed, (truth[:, :-1], truth[:, 1:]), pairs)
    for _ in range(ITERATIONS):
        emission = np.zeros((len(pages), longest, 2))
        emission[:, :, 1] = np.bincount(cells, weights[features], truth.size).reshape(truth.shape)
        forward, backward = emission.copy(), np.zeros_like(emission)
        for t in range(1, longest):
            step = _log_sum(forward[:, t - 1, :, None] + moves, 1) + emission[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = _log_sum(moves + (emission[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = _log_sum(forward[:, -1], 1)[:, None]
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - total) * real
        joint = np.exp(forward[:, :-1, :, None] + moves + (emission + backward)[:, 1:, None, :] - total[..., None, None])
        slope_w = np.bincount(features, (truth - chance).ravel()[cells], len(weights)) - PENALTY * len(pages) * weights
        slope_m = observed - (joint * pairs[..., None, None]).sum(axis=(0, 1))
        seen_w += slope_w ** 2
        seen_m += slope_m ** 2
        weights += RATE * slope_w / np.sqrt(seen_w)
        moves += RATE * slope_m / np.sqrt(seen_m)
    return MainTextModel({f: float(weights[i]) for f, i in numbers.items()}, moves.tolist())


@lru_cache(maxsize=1)
def default_model() -> MainTextModel:
    """The model trained on the library's labelled pages."""
    return train_main_text(labelled_pages())


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``pages`` (html and any other columns) with the main text of each page as ``text``, replacing any such column.

    A null or empty page, or one without main text, gives an empty text.
    """
    model = model or default_model()
    rows = pages.withColumn("text", F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "html"):
                texts = [model.main_text(html) for html in piece["html"].to_pylist()]
                yield piece.set_column(piece.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return rows.mapInArrow(run, rows.schema)
