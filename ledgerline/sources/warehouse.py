"""Warehouse tables: read them whole, give them plain column names, and append them to a store.

A :class:`Store` names where tables live.  ``kind`` is one of

* ``"parquet"`` - ``<location>/<table>.parquet`` folders or files, the form the test tables come in;
* ``"catalog"`` - tables of the session catalog (Hive metastore), ``<location>.<table>``;
* ``"jdbc"``    - a JDBC database at URL ``location``; ``options`` carries user, password, driver and so on.

Spark reads a JDBC table through one connection.  A numeric column can split the read into equal steps
(``partition_column``/``bounds``/``num_partitions``), and :func:`read_ranges` splits it at given keys of any type.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Default JDBC write settings of the load: 2000-row batches, no transaction isolation.
JDBC_BATCH_SIZE = 2000
JDBC_ISOLATION = "NONE"


@dataclass(frozen=True)
class Store:
    kind: str
    location: str
    options: dict[str, str] = field(default_factory=dict)

    def table_path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}.parquet"


def read_parquet_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def read_table(spark: SparkSession, source: Store, table: str, *, partition_column: str | None = None,
               bounds: tuple[int, int] | None = None, num_partitions: int | None = None,
               fetch_size: int | None = None) -> DataFrame:
    """Full scan of one warehouse table, with its own schema."""
    if source.kind == "parquet":
        return spark.read.parquet(source.table_path(table))
    if source.kind == "catalog":
        return spark.table(f"{source.location}.{table}" if source.location else table)
    if source.kind != "jdbc":
        raise ValueError(f"unknown store kind {source.kind!r}")
    if source.location.startswith("jdbc:hive2:") and not source.options.get("allowHiveJdbc"):
        # Spark quotes identifiers with double quotes, which HiveQL reads as string literals; read Hive
        # tables through the catalog instead, unless the deployment has registered a Hive JDBC dialect.
        raise ValueError("read Hive tables with kind='catalog'; Spark has no Hive JDBC dialect")
    reader = spark.read.format("jdbc").option("url", source.location).option("dbtable", table)
    for key, value in source.options.items():
        if key != "allowHiveJdbc":
            reader = reader.option(key, value)
    if partition_column:
        if not bounds or not num_partitions:
            raise ValueError("a partition column needs bounds and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(num_partitions)))
    if fetch_size:
        reader = reader.option("fetchsize", str(fetch_size))
    return reader.load()


def read_ranges(spark: SparkSession, source: Store, table: str, key: str, starts: list) -> DataFrame:
    """The whole table with a column ``range_no``, from 1: rows are dealt by ``key`` at the given starts of ranges.

    Rows below the first start, and those without a key, are in the first range.  A JDBC table is read through one
    connection for each range, all at the same time; files are scanned once, since Spark reads them in parallel anyway.
    """
    if source.kind != "jdbc" or len(starts) < 2:
        number = F.greatest(F.lit(1), F.lit(1), *[F.when(F.col(f"`{key}`") >= F.lit(start), number)
                                                  for number, start in enumerate(starts, 1)])
        return read_table(spark, source, table).withColumn("range_no", number)

    def literal(value) -> str:
        return "'" + str(value).replace("'", "''") + "'" if not isinstance(value, (int, float, Decimal)) else str(value)

    name = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(source.location).quoteIdentifier(key)
    between = [f"{name} >= {literal(a)} AND {name} < {literal(b)}" for a, b in zip(starts[1:], starts[2:])]
    ranges = [f"{name} < {literal(starts[1])} OR {name} IS NULL", *between, f"{name} >= {literal(starts[-1])}"]
    parts = [spark.read.jdbc(source.location, table, predicates=[where], properties=source.options)
             .withColumn("range_no", F.lit(number)) for number, where in enumerate(ranges, 1)]
    return reduce(DataFrame.unionByName, parts)


def strip_table_prefix(df: DataFrame, table: str) -> DataFrame:
    """Rename ``<table>.<column>`` columns to ``<column>``.

    Only a real leading ``<table>.`` is removed; other names stay as they are.  Two columns that would end
    up with the same name raise ``ValueError`` instead of producing an ambiguous table.  ``toDF`` renames by
    position, so dotted names never need quoting.
    """
    prefix = f"{table}."
    names = [c[len(prefix):] if c.startswith(prefix) and len(c) > len(prefix) else c for c in df.columns]
    seen: set[str] = set()
    for name in names:
        if name in seen:
            raise ValueError(f"column {name!r} appears twice after removing the prefix {prefix!r}")
        seen.add(name)
    return df.toDF(*names)


def append_table(df: DataFrame, target: Store, table: str, *, mode: str = "append",
                 batch_size: int = JDBC_BATCH_SIZE, writers: int | None = None,
                 isolation: str = JDBC_ISOLATION) -> None:
    """Write ``df`` to ``table`` of ``target``; appends by default, ``mode="overwrite"`` replaces.

    For JDBC, ``writers`` caps the number of concurrent connections (by default each task has one) and rows go in
    batches of ``batch_size``.  A rerun in append mode appends the rows again.
    """
    if target.kind == "parquet":
        df.write.mode(mode).parquet(target.table_path(table))
        return
    if target.kind == "catalog":
        name = f"{target.location}.{table}" if target.location else table
        df.write.mode(mode).saveAsTable(name)
        return
    if target.kind != "jdbc":
        raise ValueError(f"unknown store kind {target.kind!r}")
    writer = (df.write.mode(mode).format("jdbc").option("url", target.location).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("isolationLevel", isolation))
    if writers:
        writer = writer.option("numPartitions", str(writers))
    for key, value in target.options.items():
        writer = writer.option(key, value)
    writer.save()


def file_system(spark: SparkSession, path: str):
    """The path as an object of the file system that Spark reads it from, and that file system."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def replace_files(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Make ``df``, which may be computed from the files at ``path``, their new content.

    The new files are written beside the old ones and take their name only when they are complete.  The old ones stay
    there as ``<path>.old-<time>``, for their owner to delete.
    """
    spark, now = df.sparkSession, time.time_ns()
    df.write.partitionBy(*partition_by).parquet(f"{path}.new-{now}")
    old, files = file_system(spark, path)
    if files.exists(old) and not files.rename(old, file_system(spark, f"{path}.old-{now}")[0]):
        raise OSError(f"cannot rename {path}")
    if not files.rename(file_system(spark, f"{path}.new-{now}")[0], old):
        raise OSError(f"cannot rename {path}.new-{now}")


def replace_table(df: DataFrame, target: Store, table: str) -> None:
    """Make ``df``, which may be computed from the table itself, the new content of a table in a Parquet store."""
    replace_files(df, target.table_path(table))


def restore_table(spark: SparkSession, target: Store, table: str) -> None:
    """If :func:`replace_table` was interrupted after it had moved the old table away, move that one back."""
    path = target.table_path(table)
    location, files = file_system(spark, path)
    if not files.exists(location):
        moved = files.globStatus(file_system(spark, f"{path}.old-*")[0])
        if moved and not files.rename(max((m.getPath() for m in moved), key=lambda p: p.getName()), location):
            raise OSError(f"cannot restore {path}")
