"""Sources and sinks: CSV, JSON and JDBC reads; overwrite, append, season
backfill and keyed publishing writes.

A stored table is replaced by writing a new version beside the old one and
then committing it, so a stop at any time leaves a whole table to read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ``parts`` are the folders of a version that count, or null if all of it does.
COMMIT_SCHEMA = "number long, version string, parts array<string>"
#: Partition column that tells apart the contents a partition has had.
PRINT = "print"
#: Folder within a version; readers of the version skip it for its underscore.
SOURCES = "_sources"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header row; types are inferred only when no
    schema is given."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def jdbc_scan(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a SQL query as a table, in parallel ranges of ``partition_column``
    when one is given (a single JDBC partition otherwise)."""
    table = f"({query}) AS q"
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack landed batches by column name; a column missing from a batch is
    NULL there and duplicates stay. For files in one folder a single
    multi-file scan does the same."""
    if not batches:
        raise ValueError("no batches to stack")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def table_overwrite(df: DataFrame, target: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``target`` whole and return the new one.

    The rows go to a new version folder, which becomes current once it is
    written; if the job fails, the old table stays. Read the current one with
    ``stored_table``.
    """
    version = f"{target}/v-{uuid.uuid4().hex}"
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    commit_version(df.sparkSession, target, version)
    return df.sparkSession.read.format(fmt).load(version)


def stored_table(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The current version of the table at ``target``."""
    newest = _newest_commit(spark, target)
    if newest is None:
        raise FileNotFoundError(f"no table is stored at {target}")
    if newest["parts"] is not None:
        folders = [f"{newest['version']}/{part}" for part in newest["parts"]]
        return spark.read.option("basePath", newest["version"]).format(fmt).load(folders).drop(PRINT)
    return spark.read.format(fmt).load(newest["version"])


def table_append(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Add the rows of ``df`` to the current version of the table at ``target``."""
    version = latest_published(df.sparkSession, target)
    if version is None:
        table_overwrite(df, target, fmt)
    else:
        df.write.mode("append").format(fmt).save(version)


def append_batch(df: DataFrame, target: str, column: str, batch: str) -> DataFrame:
    """Add ``df`` to the table at ``target`` as the batch named ``batch``, a value of
    the partition column ``column``; returns the stored rows of the batch.

    Running a batch again replaces its rows, so none are doubled. Read all batches
    with ``spark.read.parquet(target)``.
    """
    df.withColumn(column, F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(column).parquet(target)
    stored = df.sparkSession.read.schema(df.schema.add(column, "string")).parquet(target)
    return stored.where(F.col(column) == batch).drop(column)


def jdbc_truncate_reload(df: DataFrame, url: str, table: str,
                         properties: dict | None = None) -> None:
    """Empty a database table, keep its definition, and refill it in one job."""
    props = dict(properties or {})
    df.write.option("truncate", True).jdbc(url, table, mode="overwrite", properties=props)


def table_exists(spark: SparkSession, target: str, fmt: str = "parquet") -> bool:
    """True when a readable table is stored at ``target``."""
    try:
        spark.read.format(fmt).load(target).schema
    except AnalysisException:
        return False
    return True


def fingerprint(df: DataFrame) -> str:
    """Content fingerprint of a table: row count and an order-free sum of row
    hashes, from one scan with a map-side partial aggregate."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)"))
                 .alias("h")).first()
    return f"{row['n']}-{row['h']}"


def season_backfill(spark: SparkSession, df: DataFrame, target: str, column: str,
                    per_batch: int = 20) -> list:
    """Write ``df`` to ``target`` partitioned by ``column``, ``per_batch`` values
    a job, smallest first. Returns the values written.

    ``target`` belongs to one input. Values finished by an earlier run are
    recorded beside the data and skipped, so a stopped backfill goes on where it
    was. The rebalance hint lets Spark give large values more writers.
    """
    progress = f"{target}/_finished"
    done = set()
    if table_exists(spark, progress, "json"):
        done = {r[0] for r in spark.read.schema("value string").json(progress).collect()}
    # The set of partition values (seasons) is small and bounded.
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    values = [v for v in values if str(v) not in done]
    for i in range(0, len(values), per_batch):
        batch = values[i:i + per_batch]
        (df.where(F.col(column).isin(batch)).hint("rebalance", column).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(target))
        spark.createDataFrame([(str(v),) for v in batch], "value string").coalesce(1) \
            .write.mode("append").json(progress)
    return values


def partition_prints(df: DataFrame, column: str) -> dict:
    """Fingerprint of each partition: its row count and an order-free sum of row hashes."""
    values = [F.col(c) for c in df.columns]
    nulls = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in values])
    rows = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"),
                                  F.sum(F.xxhash64(*values, nulls).cast("decimal(38,0)")).alias("h"))
    return {r[column]: f"{r['n']}-{r['h']}" for r in rows.collect()}


def write_partitions(rows: DataFrame, root: str, column: str, prints: dict, per_batch: int = 40,
                     clustered: bool = False) -> list:
    """Make the table at ``root`` consist of the partitions in ``prints``, a
    fingerprint for each value of ``column``. Returns the values written.

    A partition with that fingerprint which is stored already, by this run or any
    earlier one, is taken as it is; ``rows`` has the others. They are written
    ``per_batch`` values a job, and each job is recorded, so a stopped run goes on
    where it was. Readers keep the previous table until all are there. ``rows`` are
    shuffled by ``column`` first, unless they are ``clustered`` by it already.
    """
    spark, target, ledger = rows.sparkSession, f"{root}/partitions", f"{root}/written"
    if not prints:
        table_overwrite(rows.limit(0), root)  # keeps the columns of an empty table
        return []
    done = {r[0] for r in spark.read.schema("part string").json(ledger).collect()} \
        if table_exists(spark, ledger, "json") else set()
    parts = {value: f"{column}={value}/{PRINT}={mark}" for value, mark in prints.items()}
    missing = sorted(value for value, part in parts.items() if part not in done)
    for i in range(0, len(missing), per_batch):
        batch = missing[i:i + per_batch]
        marks = spark.createDataFrame([(v, prints[v]) for v in batch], f"{column} {dict(rows.dtypes)[column]}, {PRINT} string")
        marked = rows.where(F.col(column).isin(batch)).join(F.broadcast(marks), column)
        (marked if clustered else marked.hint("rebalance", column)) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column, PRINT).parquet(target)
        spark.createDataFrame([(parts[v],) for v in batch], "part string").coalesce(1).write.mode("append").json(ledger)
    if missing or stored_prints(spark, root) != {str(v): p for v, p in prints.items()}:
        commit_version(spark, root, target, sorted(parts.values()))
    return missing


def stored_prints(spark: SparkSession, root: str) -> dict[str, str]:
    """Fingerprint of each partition of the current table, by its value as text."""
    newest = _newest_commit(spark, root)
    pairs = [part.split("/") for part in (newest["parts"] or [])] if newest else []
    return {value.split("=", 1)[1]: mark.split("=", 1)[1] for value, mark in pairs}


def commit_version(spark: SparkSession, root: str, version: str, parts: list[str] | None = None) -> None:
    """Make the folder ``version`` the current one of ``root``, or its ``parts``.

    Commits are only ever added, each with a higher number, so no reader and no
    stop in between finds ``root`` without a current version.
    """
    commits = _commits(spark, root)
    number = 1 + (commits.agg(F.max("number")).first()[0] or 0) if commits else 1
    spark.createDataFrame([(number, version, parts)], COMMIT_SCHEMA).coalesce(1) \
        .write.mode("append").json(f"{root}/commits")


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    if not table_exists(spark, f"{root}/commits", "json"):
        return None
    return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/commits")


def publish_version(spark: SparkSession, root: str, df: DataFrame, sources: DataFrame | None = None) -> str:
    """Write ``df`` as a new version below ``root``, make it current and return
    its folder. A stop in between leaves the previous version current.
    ``sources`` (see ``source_files``) are the files that went into it."""
    version = f"{root}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    if sources is not None:
        sources.coalesce(1).write.json(f"{version}/{SOURCES}")
    commit_version(spark, root, version)
    return version


def source_file() -> Column:
    """The file a row was read from, with the time of its last change."""
    return F.concat_ws(" ", "_metadata.file_modification_time", "_metadata.file_path")


def source_files(df: DataFrame) -> DataFrame:
    """(file): the files behind ``df``, a scan of landed files."""
    return df.select(source_file().alias("file")).distinct()


def version_sources(spark: SparkSession, version: str) -> DataFrame:
    """(file): the files that went into a published version."""
    return spark.read.schema("file string").json(f"{version}/{SOURCES}")


def latest_published(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version below ``root``, or None."""
    newest = _newest_commit(spark, root)
    return newest["version"] if newest else None


def _newest_commit(spark: SparkSession, root: str) -> Row | None:
    commits = _commits(spark, root)
    # Two runs that commit at once get the same number; the name decides for every reader.
    return commits.orderBy(F.desc("number"), F.desc("version")).first() if commits else None


class DuplicateKeyError(ValueError):
    """A table about to be published has a key value more than once."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` when some key value occurs twice."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"key {list(keys)} is not unique, e.g. {dup[0].asDict()}")


def keyed_version(df: DataFrame, keys: Sequence[str], target: str) -> str:
    """Write a keyed serving table as a new version below ``target``, clustered
    and sorted by key, check the key on the written files, and return the
    folder. The version isn't current yet."""
    version = f"{target}/v-{uuid.uuid4().hex}"
    df.repartition(*keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(version)
    assert_unique(df.sparkSession.read.parquet(version), keys)
    return version


def make_current(spark: SparkSession, target: str, version: str, writer=None) -> None:
    """Commit a checked version. ``writer``, when given, first receives each
    partition's rows (an iterator) on the executors, e.g. a batched client of a
    key-value store."""
    if writer is not None:
        spark.read.parquet(version).foreachPartition(writer)
    commit_version(spark, target, version)


def keyed_publish(df: DataFrame, keys: Sequence[str], target: str, writer=None) -> str:
    """Write, check and commit a keyed serving table; returns the folder now current."""
    version = keyed_version(df, keys, target)
    make_current(df.sparkSession, target, version, writer)
    return version
