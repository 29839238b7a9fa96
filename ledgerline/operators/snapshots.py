"""Whole-row deduplication, snapshot merging and data-quality checks for warehouse tables.

Warehouse tables arrive as monthly snapshots marked by ``etl_dt`` and contain exact repeated rows.  None of
these operators assumes a key unless it is given one.  Picking one row per key uses ``min_by`` over an
ordering struct, which Spark aggregates partially on the map side, so a key with very many rows does not
end up sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once; NULL equals NULL, nothing is trimmed."""
    return df.dropDuplicates()


def replication_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, rows_read (all rows) and rows_written (distinct rows), from one aggregation."""
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
                       F.count(F.lit(1)).cast("bigint").alias("rows_written")) \
        .select(F.lit(table_name).alias("table_name"), "rows_read", "rows_written")


def _days(date_col: Column) -> Column:
    return F.unix_date(date_col)


def latest_per_key(df: DataFrame, key: str, amount: str, date: str = "etl_dt", owner: str = "uid") -> DataFrame:
    """One row per ``key``: latest ``date``; on a tie the largest ``amount`` (NULL lowest), then the
    smallest ``owner``; remaining ties are broken by the other columns so the choice is deterministic."""
    others = [c for c in df.columns if c not in (key, date, amount, owner)]
    rank = F.struct(
        (-_days(F.col(date))).alias("r_date"),
        F.col(amount).isNull().alias("r_amount_null"),
        (-F.col(amount)).alias("r_amount"),
        F.col(owner).alias("r_owner"),
        *[F.col(c).alias(f"r_{i}") for i, c in enumerate(others)],
    )
    row = F.struct(*[F.col(c) for c in df.columns])
    best = df.groupBy(key).agg(F.min_by(row, rank).alias("_best"))
    return best.select(*[F.col("_best")[c].alias(c) for c in df.columns])


def upsert_snapshot(current: DataFrame, snapshot: DataFrame, key: str, amount: str) -> DataFrame:
    """Merge a snapshot into a current table: new keys are inserted, rows with an older date replaced.

    Merging the same snapshot twice gives the same table.
    """
    return latest_per_key(current.unionByName(snapshot), key, amount)


def key_conflicts(df: DataFrame, key: str = "uid") -> DataFrame:
    """Keys carrying at least two distinct rows: n_rows, n_distinct and the differing columns.

    A column differs when its values, NULL counting as a value, are not all equal within the key.  Rows are
    first reduced to distinct rows with their multiplicity, then aggregated per key with constant-size
    state per column (min, max, non-NULL count), so no key's rows are ever collected.
    """
    others = [c for c in df.columns if c != key]
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")]
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}"), F.count(c).alias(f"_nn{i}")]
    per_key = distinct.groupBy(key).agg(*aggs).where(F.col("n_distinct") >= 2)
    differs = [
        F.when((F.col(f"_min{i}") != F.col(f"_max{i}"))
               | ((F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("n_distinct"))), F.lit(c))
        for i, c in enumerate(others)
    ]
    return per_key.select(key, "n_rows", "n_distinct", F.concat_ws(",", *differs).alias("differing_columns"))


def installment_orphans(plans: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct plan rows whose card is unknown ('no_card') or owned by another customer ('uid_mismatch')."""
    plan_rows = plans.dropDuplicates()
    known = cards.select("card_no").distinct()
    owners = cards.select("card_no", "uid").distinct()
    no_card = plan_rows.join(known, "card_no", "left_anti").withColumn("reason", F.lit("no_card"))
    mismatch = (plan_rows.join(known, "card_no", "left_semi").join(owners, ["card_no", "uid"], "left_anti")
                .withColumn("reason", F.lit("uid_mismatch")))
    cols = ["card_no", "uid", "mp_type", "total_amt", "start_date", "reason"]
    return no_card.select(*cols).unionByName(mismatch.select(*cols))


def latest_dates(df: DataFrame, date: str = "etl_dt", n: int = 2) -> list:
    """The ``n`` largest distinct dates of a snapshot table, newest first (a small driver-side list)."""
    dates = []
    remaining = df.select(date).where(F.col(date).isNotNull())
    for _ in range(n):
        top = remaining.agg(F.max(date)).first()[0]
        if top is None:
            break
        dates.append(top)
        remaining = remaining.where(F.col(date) < F.lit(top))
    return dates


def snapshot_changes(df: DataFrame, new_dt, old_dt, key: str = "acct_no", amount: str = "bal",
                     date: str = "etl_dt", owner: str = "uid") -> DataFrame:
    """Accounts that are new, gone or changed in ``amount`` between two snapshots.

    One aggregation by key pivots both snapshots side by side; per snapshot the amount is the largest of the
    key's rows there.  The owner comes from the newest row, the smallest on ties.
    """
    wanted = [d for d in (new_dt, old_dt) if d is not None]
    rows = df.where(F.col(date).isin(*wanted))
    is_new = F.col(date) == F.lit(new_dt)
    is_old = F.col(date) == F.lit(old_dt) if old_dt is not None else F.lit(False)
    per_key = rows.groupBy(key).agg(
        F.max(is_old).alias("in_old"), F.max(is_new).alias("in_new"),
        F.max(F.when(is_old, F.col(amount))).alias("old_bal"),
        F.max(F.when(is_new, F.col(amount))).alias("new_bal"),
        F.min(F.struct((-_days(F.col(date))).alias("d"), F.col(owner).alias("o")))["o"].alias(owner))
    change = (F.when(~F.col("in_old"), F.lit("new")).when(~F.col("in_new"), F.lit("gone"))
              .when(~F.col("old_bal").eqNullSafe(F.col("new_bal")), F.lit("changed")))
    return (per_key.select(key, owner, change.alias("change"), "old_bal", "new_bal")
            .where(F.col("change").isNotNull()))
