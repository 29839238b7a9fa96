"""JSON transaction events -> rows of per-type detail tables.

An event is one first-occurrence payload of the topic.  The steps:

1. bind the line to the envelope (:func:`parse_events`), rejecting what cannot be used;
2. apply per-type field renames (:func:`rename_fields`; ``sa`` events carry ``tran_date`` as
   ``tran_date_date``);
3. delete single quotes from every value (:func:`clean_values`);
4. check each event against the detail-table catalog (:func:`with_load_reason`): a known type, only known
   columns, required columns present, every value convertible;
5. project each type's events onto its table's typed columns (:func:`typed_rows`).

Everything after the parse is a built-in map or string expression without any shuffle; the catalog is a
small schema table and is turned into literal expressions once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import utf8_text
from ledgerline.functions.event_json import parse_envelope, unpack

#: Per-type key renames: sa events carry their transaction date as tran_date_date.
FIELD_RENAMES = {"sa": {"tran_date_date": "tran_date"}}
#: Character deleted from every body value before loading.
DELETED_CHARACTER = "'"
#: Detail table of an event type.
TABLE_PREFIX, TABLE_SUFFIX = "dm.dm_v_tr_", "_mx"
#: Largest detail catalog this module turns into expressions.
MAX_CATALOG_ROWS = 100_000


def target_table(event_type: Column) -> Column:
    return F.concat(F.lit(TABLE_PREFIX), event_type, F.lit(TABLE_SUFFIX))


def may_be_type(line: Column, event_type: str) -> Column:
    """False for raw lines that cannot hold an event of the type: they have neither its name nor an escape that could spell it."""
    text = line.cast("binary")
    return F.contains(text, F.lit(event_type.encode())) | F.contains(text, F.lit(b"\\u"))


def parse_events(events: DataFrame, *more: str) -> DataFrame:
    """partition, offset, value, event_date, event_type, fields, reason for every event line, and its columns ``more``."""
    parsed = events.select("partition", "offset", "value", *more,
                           parse_envelope(F.col("value"), [F.col("partition"), F.col("offset")]).alias("_p"))
    return parsed.select("partition", "offset", "value", *unpack(F.col("_p")), *more)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def body_fields(parsed: DataFrame) -> DataFrame:
    """One row per accepted event and body key: partition, offset, event_type, field, value."""
    return (accepted(parsed).select("partition", "offset", "event_type",
                                    F.explode(F.map_entries("fields")).alias("_e"))
            .select("partition", "offset", "event_type", F.col("_e")["key"].alias("field"),
                    F.col("_e")["value"].alias("value")))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row: a one-element ``transform`` binds it to a lambda
    variable, so an expensive expression referenced many times in ``body`` is not repeated."""
    return F.transform(F.array(value), body)[0]


def _key_not_in(keys: tuple[str, ...]):
    def test(entry: Column) -> Column:
        return ~entry["key"].isin(*keys)
    return test


def _not_in(names: tuple[str, ...]):
    def test(name: Column) -> Column:
        return ~name.isin(*names)
    return test


def _sorted_map(entries: Column) -> Column:
    return F.map_from_entries(F.array_sort(entries))


def _renamer(event_type: str, old: str, new: str):
    def apply(fields: Column) -> Column:
        kept = F.filter(F.map_entries(fields), _key_not_in((old, new)))
        moved = F.array(F.struct(F.lit(new).alias("key"), F.try_element_at(fields, F.lit(old)).alias("value")))
        renamed = _sorted_map(F.concat(kept, moved))
        return F.when((F.col("event_type") == F.lit(event_type)) & F.map_contains_key(fields, old),
                      renamed).otherwise(fields)
    return apply


def renamed_fields(fields: Column, renames: dict[str, dict[str, str]] | None = None) -> Column:
    renames = FIELD_RENAMES if renames is None else renames
    for event_type, mapping in renames.items():
        for old, new in mapping.items():
            fields = bind(fields, _renamer(event_type, old, new))
    return fields


def rename_fields(df: DataFrame, renames: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Move values to their new key for the listed event types, replacing an existing value there.

    A body without the old key is left alone.  The moved value may be NULL.
    """
    return df.withColumn("fields", renamed_fields(F.col("fields"), renames))


def cleaned_fields(fields: Column) -> Column:
    return F.transform_values(fields, lambda k, v: F.replace(v, F.lit(DELETED_CHARACTER), F.lit("")))


def clean_values(df: DataFrame) -> DataFrame:
    """Delete every single quote from the values; keys and NULLs stay as they are."""
    return df.withColumn("fields", cleaned_fields(F.col("fields")))


def cleaned_events(parsed: DataFrame) -> DataFrame:
    """Accepted events with renamed and cleaned fields: partition, offset, event_type, fields (+ value)."""
    return accepted(parsed).select("partition", "offset", "value", "event_type",
                                   cleaned_fields(renamed_fields(F.col("fields"))).alias("fields"))


@dataclass(frozen=True)
class DetailColumn:
    name: str
    data_type: str
    ordinal: int
    nullable: bool


def read_catalog(detail_columns: DataFrame) -> dict[str, list[DetailColumn]]:
    """The detail-table catalog as {event_type: columns in ordinal order}.

    The catalog describes table schemas, so it is small; it is fetched once, with a hard size check, and
    becomes literal expressions in the plan.
    """
    rows = (detail_columns.select("event_type", "column_name", "data_type", "ordinal", "nullable")
            .dropDuplicates(["event_type", "column_name"]).limit(MAX_CATALOG_ROWS + 1).collect())
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"detail catalog has more than {MAX_CATALOG_ROWS} columns")
    catalog: dict[str, list[DetailColumn]] = {}
    for r in rows:
        catalog.setdefault(r.event_type, []).append(
            DetailColumn(r.column_name, r.data_type.strip().upper(), int(r.ordinal), bool(r.nullable)))
    return {t: sorted(cols, key=lambda c: c.ordinal) for t, cols in catalog.items()}


_DECIMAL = re.compile(r"DECIMAL\((\d+),\s*(\d+)\)")


def convert(text: Column, data_type: str) -> tuple[Column, Column]:
    """(typed value, convertible flag) for a text value; no trimming, exact formats only.

    DATE from yyyy-MM-dd; integer types from an optional '-' and digits within range; DECIMAL(p,s) from an
    optional '-', digits and optionally '.' with 1..s digits; STRING unchanged.  Also DOUBLE/FLOAT (plain or
    exponent notation), BOOLEAN ('true'/'false') and TIMESTAMP (yyyy-MM-dd HH:mm:ss, session zone).
    """
    t = data_type.upper()
    if t == "STRING":
        return text, F.lit(True)
    if t == "DATE":
        typed, exact = text.try_cast("date"), text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        return F.when(exact, typed), exact & typed.isNotNull()
    integers = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "INTEGER": "int", "BIGINT": "bigint"}
    if t in integers:
        typed = text.try_cast(integers[t])
        return typed, text.rlike(r"\A-?[0-9]+\z") & typed.isNotNull()
    if t in ("DOUBLE", "FLOAT", "REAL"):
        typed = text.try_cast("float" if t == "FLOAT" else "double")
        return typed, text.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z") & typed.isNotNull()
    if t == "BOOLEAN":
        return (text == F.lit("true")), text.isin("true", "false")
    if t == "TIMESTAMP":
        typed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
        return typed, text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z") & typed.isNotNull()
    m = _DECIMAL.fullmatch(t)
    if m:
        precision, scale = int(m.group(1)), int(m.group(2))
        typed = text.try_cast(f"decimal({precision},{scale})")
        fraction = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
        return typed, text.rlike(rf"\A-?[0-9]+{fraction}\z") & typed.isNotNull()
    raise ValueError(f"unsupported detail column type {data_type!r}")


def _field(name: str, fields: Column | None = None) -> Column:
    return F.try_element_at(F.col("fields") if fields is None else fields, F.lit(name))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _reason_for(catalog: dict[str, list[DetailColumn]]):
    def reason_of(fields: Column) -> Column:
        reason = None
        for event_type, cols in catalog.items():
            names = tuple(c.name for c in cols)
            unknown = F.exists(F.map_keys(fields), _not_in(names))
            missing = _any([_field(c.name, fields).isNull() for c in cols if not c.nullable])
            bad = _any([_field(c.name, fields).isNotNull() & ~convert(_field(c.name, fields), c.data_type)[1]
                        for c in cols if c.data_type != "STRING"])
            check = (F.when(unknown, F.lit("unknown_field")).when(missing, F.lit("null_required"))
                     .when(bad, F.lit("bad_value")))
            is_type = F.col("event_type") == F.lit(event_type)
            reason = F.when(is_type, check) if reason is None else reason.when(is_type, check)
        return F.lit("no_schema") if reason is None else reason.otherwise(F.lit("no_schema"))
    return reason_of


def load_reason(catalog: dict[str, list[DetailColumn]], fields: Column | None = None) -> Column:
    """First failing load check, NULL when the event loads: no_schema, unknown_field, null_required,
    bad_value.  Type names compare exactly.  The fields map is bound once and then inspected."""
    return bind(F.col("fields") if fields is None else fields, _reason_for(catalog))


def with_load_reason(cleaned: DataFrame, catalog: dict[str, list[DetailColumn]]) -> DataFrame:
    return cleaned.withColumn("load_reason", load_reason(catalog))


def judged_events(parsed: DataFrame, catalog: dict[str, list[DetailColumn]]) -> DataFrame:
    """Every parsed event with its renamed and cleaned fields and ``load_reason``, the first reason of parsing or loading why it
    does not load.  A load keeps this table and takes its detail tables and its quarantine from it."""
    cleaned = parsed.withColumn("fields", cleaned_fields(renamed_fields(F.col("fields"))))
    return cleaned.withColumn("load_reason", F.coalesce("reason", load_reason(catalog)))


def loaded_events(checked: DataFrame, *more: str) -> DataFrame:
    """Events that load: partition, offset, event_type, target_table, fields and the columns ``more``."""
    return checked.where(F.col("load_reason").isNull()).select(
        "partition", "offset", "event_type", target_table(F.col("event_type")).alias("target_table"), "fields", *more)


def refused_events(judged: DataFrame, *more: str) -> DataFrame:
    """Events that do not load: partition, offset, value as text, first failing reason and the columns ``more``."""
    return judged.where(F.col("load_reason").isNotNull()).select(
        "partition", "offset", utf8_text(F.col("value")).alias("value"), F.col("load_reason").alias("reason"), *more)


def rejected_events(parsed: DataFrame, catalog: dict[str, list[DetailColumn]]) -> DataFrame:
    """The events of ``parsed`` that do not load, like :func:`refused_events`."""
    return refused_events(judged_events(parsed, catalog))


def typed_rows(loaded: DataFrame, catalog: dict[str, list[DetailColumn]], event_type: str) -> DataFrame:
    """The detail table of one type: partition, offset and the catalog's columns, typed, missing as NULL."""
    cols = catalog.get(event_type, [])
    rows = loaded.where(F.col("event_type") == F.lit(event_type))
    if not cols:
        return rows.select("partition", "offset")
    # All texts are looked up in one loop: a lookup written out for each column makes code too long to be compiled well.
    names = F.array(*[F.lit(c.name) for c in cols])
    texts = bind(F.col("fields"), lambda fields: F.transform(names, lambda name: F.try_element_at(fields, name)))
    return rows.select("partition", "offset", texts.alias("_texts")).select(
        "partition", "offset", *[convert(F.col("_texts")[i], c.data_type)[0].alias(c.name) for i, c in enumerate(cols)])


#: Column types that can be proposed, from the narrowest; text that fits none of the others is a STRING.
PROPOSED_TYPES = ("INT", "DECIMAL(18,2)", "DATE")


def propose_columns(cleaned: DataFrame, catalog: dict[str, list[DetailColumn]]) -> DataFrame:
    """Catalog rows for the event types that have none, such that all their events load.

    One row for each key of a type.  Its type is the first of :data:`PROPOSED_TYPES` that all values convert to; a number with a
    needless leading zero, like 007, is a code and stays text.  A column may be NULL unless every event fills it.
    """
    new = cleaned.where(~F.col("event_type").isin(*catalog)) if catalog else cleaned
    # An entry without a key counts the events of a type.
    entries = F.concat(F.map_entries("fields"), F.array(F.struct(F.lit(None).cast("string").alias("key"),
                                                                 F.lit("").alias("value"))))
    fields = new.select("event_type", F.explode(entries).alias("e")).select("event_type", "e.key", "e.value")
    code = F.col("value").rlike(r"\A-?0[0-9]")
    fits = {t: convert(F.col("value"), t)[1] & (~code if t != "DATE" else F.lit(True)) for t in PROPOSED_TYPES}
    per_key = fields.groupBy("event_type", "key").agg(
        F.count("value").alias("filled"), *[F.bool_and(fit).alias(t) for t, fit in fits.items()])
    events = F.max(F.when(F.col("key").isNull(), F.col("filled"))).over(Window.partitionBy("event_type"))
    data_type = F.coalesce(*[F.when(F.col(f"`{t}`"), t) for t in PROPOSED_TYPES], F.lit("STRING"))
    ordinal = F.row_number().over(Window.partitionBy("event_type").orderBy("key"))
    return (per_key.withColumn("nullable", F.col("filled") < events).where(F.col("key").isNotNull())
            .select("event_type", F.col("key").alias("column_name"), data_type.alias("data_type"),
                    ordinal.cast("int").alias("ordinal"), "nullable"))


def extra_columns(cleaned: DataFrame, catalog: dict[str, list[DetailColumn]]) -> DataFrame:
    """Catalog rows for keys that events of known types carry without a column: text that may be NULL, behind the others."""
    known = [(t, c.name) for t, columns in catalog.items() for c in columns]
    keys = (cleaned.where(F.col("event_type").isin(*catalog)) if catalog else cleaned.limit(0)).select(
        "event_type", F.explode(F.map_keys("fields")).alias("column_name")).distinct()
    keys = keys.where(~F.struct("event_type", "column_name").isin(*[F.struct(F.lit(t), F.lit(n)) for t, n in known])
                      if known else F.lit(True))
    behind = F.lit(0)
    for event_type, columns in catalog.items():
        behind = F.when(F.col("event_type") == event_type, columns[-1].ordinal).otherwise(behind)
    ordinal = behind + F.row_number().over(Window.partitionBy("event_type").orderBy("column_name"))
    return keys.select("event_type", "column_name", F.lit("STRING").alias("data_type"), ordinal.cast("int").alias("ordinal"),
                       F.lit(True).alias("nullable"))


def insert_statements(cleaned: DataFrame) -> DataFrame:
    """partition, offset, target_table and the INSERT statement of every accepted event.

    Keys in code-point order; each value single-quoted with backslashes doubled; NULL unquoted.
    """
    entries = F.array_sort(F.map_entries("fields"))
    keys = F.array_join(F.transform(entries, lambda e: e["key"]), ",")
    values = F.array_join(F.transform(entries, lambda e: F.when(e["value"].isNull(), F.lit("NULL")).otherwise(
        F.concat(F.lit("'"), F.replace(e["value"], F.lit("\\"), F.lit("\\\\")), F.lit("'")))), ",")
    table = target_table(F.col("event_type"))
    statement = F.concat(F.lit("INSERT INTO "), table, F.lit(" ("), keys, F.lit(") VALUES("), values, F.lit(")"))
    return cleaned.select("partition", "offset", table.alias("target_table"), statement.alias("statement"))


def field_profile(fields_long: DataFrame) -> DataFrame:
    """Per (event_type, field): events having it, NULL values, longest value in characters."""
    return fields_long.groupBy("event_type", "field").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_events"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).cast("bigint").alias("n_null"),
        F.max(F.length("value")).cast("int").alias("max_len"))
