"""Contact records -> contact cards.

A contact record is ``(uid, con_type, contact)``; a customer has many.  The card job keeps each distinct
record once, drops placeholder values, splits records into phones and addresses by their type code, and
joins each side's values into one comma-separated text per customer.

The card is computed in a single aggregation by ``uid``: the distinct ``(con_type, contact)`` pairs are
collected as a set, which Spark builds partially on the map side, so repeated rows are removed before the
shuffle and no second shuffle for a separate ``distinct`` is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Contact type codes that denote a phone number; the match is exact (case and blanks count).
PHONE_TYPES = ("TEL", "OTH", "MOB")
#: Contact values that carry no contact; compared exactly, without trimming.
PLACEHOLDERS = ("", "-")
#: Separator of the joined contact lists; commas inside values are not escaped.
SEPARATOR = ","

CONTACT_COLUMNS = ("uid", "con_type", "contact")
CARD_COLUMNS = ("uid", "contact_phone", "contact_address")


def channel_of(con_type: Column) -> Column:
    """'phone' for the phone type codes, 'address' for every other code, NULL included."""
    return F.when(con_type.isin(*PHONE_TYPES), F.lit("phone")).otherwise(F.lit("address"))


def is_placeholder(contact: Column) -> Column:
    """NULL, '' or '-' exactly."""
    return contact.isNull() | contact.isin(*PLACEHOLDERS)


def split_null_uid(df: DataFrame, reason: str = "null_uid") -> tuple[DataFrame, DataFrame]:
    """(rows with a uid, rejected rows with a ``reason`` column).  Together they are the input bag."""
    return df.where(F.col("uid").isNotNull()), df.where(F.col("uid").isNull()).withColumn("reason", F.lit(reason))


def select_contacts(df: DataFrame) -> DataFrame:
    """The three columns the card job uses, as strings."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in CONTACT_COLUMNS])


def distinct_contacts(df: DataFrame) -> DataFrame:
    """One row per distinct (uid, con_type, contact); NULLs compare equal, nothing is trimmed."""
    return select_contacts(df).dropDuplicates()


def drop_placeholders(df: DataFrame, column: str = "contact") -> DataFrame:
    """Rows whose contact is not NULL and not exactly a placeholder; all columns kept."""
    return df.where(~is_placeholder(F.col(column)))


def classify_contacts(df: DataFrame) -> DataFrame:
    """uid, con_type, contact and its channel, one row per input row."""
    return select_contacts(df).withColumn("channel", channel_of(F.col("con_type")))


def _valid_pairs(df: DataFrame) -> DataFrame:
    """Records that can be part of a card: a uid and a real contact value."""
    return select_contacts(df).where(F.col("uid").isNotNull() & ~is_placeholder(F.col("contact")))


def _joined(pairs: Column, channel: str | None) -> Column:
    """Sorted, comma-joined contact values of a collected set of (con_type, contact) structs."""
    if channel is not None:
        pairs = F.filter(pairs, lambda p: channel_of(p["con_type"]) == F.lit(channel))
    return F.array_join(F.array_sort(F.transform(pairs, lambda p: p["contact"])), SEPARATOR)


def contact_lists(df: DataFrame) -> DataFrame:
    """Per (uid, channel): the joined values (ascending code-point order) and their number."""
    pairs = (_valid_pairs(df).withColumn("channel", channel_of(F.col("con_type")))
             .groupBy("uid", "channel")
             .agg(F.collect_set(F.struct("con_type", "contact")).alias("pairs")))
    return pairs.select("uid", "channel", _joined(F.col("pairs"), None).alias("contacts"),
                        F.size("pairs").cast("bigint").alias("n_values"))


def cards_from_pairs(pairs: Column) -> list[Column]:
    """contact_phone and contact_address from a set of (con_type, contact) structs; '' for an empty side."""
    return [_joined(pairs, "phone").alias("contact_phone"), _joined(pairs, "address").alias("contact_address")]


def contact_cards(df: DataFrame) -> DataFrame:
    """One card per uid with at least one valid record: uid, contact_phone, contact_address.

    Rows without a uid are ignored here; :func:`split_null_uid` reports them.
    """
    grouped = _valid_pairs(df).groupBy("uid").agg(F.collect_set(F.struct("con_type", "contact")).alias("pairs"))
    return grouped.select("uid", *cards_from_pairs(F.col("pairs")))


def union_channels(phones: DataFrame, addresses: DataFrame) -> DataFrame:
    """Cards from separately built per-channel lists (uid, contacts): a bag union padded with '' for the
    missing side, merged per uid.  :func:`contact_cards` computes the same cards in one aggregation."""
    both = (phones.select("uid", F.col("contacts").alias("contact_phone"))
            .unionByName(addresses.select("uid", F.col("contacts").alias("contact_address")),
                         allowMissingColumns=True)
            .fillna("", ["contact_phone", "contact_address"]))
    return both.groupBy("uid").agg(F.concat_ws("", F.collect_list("contact_phone")).alias("contact_phone"),
                                   F.concat_ws("", F.collect_list("contact_address")).alias("contact_address"))


def conform_cards(cards: DataFrame) -> DataFrame:
    """The card table's declared shape: uid (never NULL), contact_phone, contact_address, all strings."""
    return cards.where(F.col("uid").isNotNull()).select(*[F.col(c).cast("string").alias(c) for c in CARD_COLUMNS])


def preview_cards(cards: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` cards by uid, as the load prints them; a top-k, not a full sort."""
    return cards.orderBy("uid").limit(n)


def contact_type_counts(df: DataFrame) -> DataFrame:
    """Per stored con_type (NULL its own row): channel, row count, placeholder count."""
    return (df.groupBy("con_type")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(is_placeholder(F.col("contact")), F.lit(1))).alias("n_placeholder"))
            .select("con_type", channel_of(F.col("con_type")).alias("channel"), "n_rows", "n_placeholder"))


def row_time(df: DataFrame) -> Column:
    """When a contact row was last touched: update_date, else create_date."""
    return F.coalesce(F.col("update_date"), F.col("create_date"))


def card_changes(df: DataFrame, cutoff: str) -> DataFrame:
    """Insert/update/delete set that turns cards built from rows before ``cutoff`` into current cards.

    ``cutoff`` is a timestamp text; give it a zone (``...Z``) to make it independent of the session zone.

    Old and new cards come out of one aggregation by uid (rows before the cutoff feed both), so the change
    set needs one shuffle and no join.  A row without a time counts as before the cutoff.
    """
    before = F.coalesce(row_time(df) < F.lit(cutoff).cast("timestamp"), F.lit(True))
    pair = F.struct("con_type", "contact")
    valid = df.where(F.col("uid").isNotNull() & ~is_placeholder(F.col("contact"))).withColumn("_old", before)
    grouped = (valid.groupBy("uid")
               .agg(F.collect_set(pair).alias("new_pairs"),
                    F.collect_set(F.when(F.col("_old"), pair)).alias("old_pairs")))
    new_phone, new_addr = cards_from_pairs(F.col("new_pairs"))
    old_phone, old_addr = cards_from_pairs(F.col("old_pairs"))
    has_old = F.size("old_pairs") > 0
    cards = grouped.select("uid", has_old.alias("has_old"),
                           new_phone, new_addr,
                           old_phone.alias("old_phone"), old_addr.alias("old_address"))
    action = (F.when(~F.col("has_old"), F.lit("insert"))
              .when((F.col("old_phone") != F.col("contact_phone"))
                    | (F.col("old_address") != F.col("contact_address")), F.lit("update")))
    # Old cards are built from a subset of the rows of new cards, so a uid with an old card always has a
    # new one and this input yields no 'delete'.
    return cards.select("uid", action.alias("action"), "contact_phone", "contact_address") \
        .where(F.col("action").isNotNull())


def apply_card_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change set into a card table by uid: insert, replace, delete.

    Re-applying the same change set leaves the result unchanged.
    """
    kept = target.join(changes.select("uid"), "uid", "left_anti")
    upserts = changes.where(F.col("action").isin("insert", "update")).select(*CARD_COLUMNS)
    return kept.select(*CARD_COLUMNS).unionByName(upserts)


def contact_quality(df: DataFrame) -> DataFrame:
    """Per customer, the contact rows the card rules drop or may misfile.

    n_placeholder: NULL, '' or '-'; n_padded: other values with leading or trailing blanks (kept as they
    are by the cards); n_nonstandard_type: a NULL type or one that differs from its trimmed upper-case form
    (such rows become addresses); n_phone_with_letters: phone-typed values holding letters or '@'.
    """
    contact, con_type = F.col("contact"), F.col("con_type")
    placeholder = is_placeholder(contact)
    padded = ~placeholder & (contact != F.trim(contact))
    nonstandard = con_type.isNull() | (con_type != F.upper(F.trim(con_type)))
    lettered = (channel_of(con_type) == F.lit("phone")) & ~placeholder & contact.rlike("[A-Za-z@]")

    def count_of(flag: Column) -> Column:
        return F.count(F.when(flag, F.lit(1))).cast("bigint")

    return (df.where(F.col("uid").isNotNull()).groupBy("uid")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), count_of(placeholder).alias("n_placeholder"),
                 count_of(padded).alias("n_padded"), count_of(nonstandard).alias("n_nonstandard_type"),
                 count_of(lettered).alias("n_phone_with_letters")))
