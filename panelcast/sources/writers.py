"""Sinks: atomic snapshots, keyed tables, year partitions, exports and JDBC.

Datasets are versioned.  A writer puts data in a new version folder and, only after Spark has
committed it, adds the next numbered commit to the dataset's log.  A commit lists the folder
of every partition, so a merge writes the partitions that its batch touches and carries the
others over as they are.  Readers take the newest commit: they see either the old or the
new table, never a half-written one, and a failed run leaves the old one current.  Nothing is
deleted: old versions stay until an operator prunes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import checkpoint_root

_LOG = "_commits"
_LOG_SCHEMA = T.StructType([T.StructField("number", T.LongType()),
                            T.StructField("partition", T.StringType()),
                            T.StructField("version", T.StringType())])
_PARTITION = "_partition"
# Version folder of each partition; a snapshot without partitions has the single key None.
Parts = dict[str | None, str]


def table_parts(spark: SparkSession, path: str, number: int | None = None) -> tuple[int, Parts]:
    """Number and parts of the newest commit, or of commit ``number``; (0, {}) before the first.

    Only a missing log means that nothing was written.  Any other error is raised: taking an
    unreadable table for an empty one would let the next merge replace it with its batch.
    """
    if number is None:
        try:
            log = (spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", True)
                   .parquet(os.path.join(path, _LOG)))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        number = log.agg(F.max("number")).first()[0]
    if not number:
        return 0, {}
    # One row per partition of the table.
    rows = spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(path, _LOG, f"{number:09d}")).collect()
    return number, {r.partition: r.version for r in rows}


def read_parts(spark: SparkSession, path: str, parts: Parts) -> DataFrame:
    """Rows of the given parts of a dataset; at least one."""
    return spark.read.parquet(*[
        os.path.join(path, version, *([] if part is None else [f"{_PARTITION}={part}"]))
        for part, version in parts.items()])


def changed_parts(spark: SparkSession, path: str, since: int) -> Parts:
    """Parts of the newest commit that commit ``since`` did not have; all of them for 0."""
    before = table_parts(spark, path, since)[1]
    return {part: version for part, version in table_parts(spark, path)[1].items() if before.get(part) != version}


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether the dataset has a commit."""
    return table_parts(spark, path)[0] > 0


def read_snapshot(spark: SparkSession, path: str, empty: T.StructType | None = None) -> DataFrame:
    """The current version of a dataset.

    One never written raises an error, or has no rows if ``empty`` gives its schema.
    """
    _, parts = table_parts(spark, path)
    if not parts and empty is not None:
        return spark.createDataFrame([], empty)
    if not parts:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return read_parts(spark, path, parts)


def _new_version(number: int) -> str:
    return f"v{number:09d}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, path: str, number: int, parts: Parts) -> None:
    """Make ``parts`` the table; fails if another writer has taken the number."""
    (spark.createDataFrame([(number, part, version) for part, version in parts.items()], _LOG_SCHEMA)
     .coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, _LOG, f"{number:09d}")))


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   sort_within: list[str] | None = None, after: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the dataset at ``path``; return the written rows.

    The version becomes visible only after the data commit succeeded.  Commits are numbered,
    so their order doesn't depend on clocks.  ``after`` is the commit that ``df`` builds on
    (default: the newest one now); if another writer has committed since, this one fails.
    """
    spark = df.sparkSession
    number = (table_parts(spark, path)[0] if after is None else after) + 1
    version = _new_version(number)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, version))
    _commit(spark, path, number, {None: version})
    return spark.read.parquet(os.path.join(path, version))


def _write_parts(df: DataFrame, partition: str | None, target: str) -> list[str | None]:
    """Write ``df`` split by ``partition`` under ``target``; return the partitions that it has."""
    if partition is None:
        df.write.mode("errorifexists").parquet(target)
        return [None]
    (df.withColumn(_PARTITION, F.expr(partition)).hint("rebalance", _PARTITION)
     .write.mode("errorifexists").partitionBy(_PARTITION).parquet(target))
    written = df.sparkSession.read.schema(df.schema.add(_PARTITION, T.StringType())).parquet(target)
    return [r[0] for r in written.select(_PARTITION).distinct().collect()]


def merge_parts(batch: DataFrame, path: str, partition: str | None = None,
                merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge ``batch`` into the dataset at ``path``, rewriting only the partitions it touches.

    ``partition`` is SQL for a text that follows from the key (a month, say), so that all
    versions of a row share a partition.  ``merge`` makes the new rows of the touched partitions from their
    current ones and the batch; without it the batch replaces them.  An empty batch
    commits nothing to a written table.  Returns the whole table.
    """
    spark = batch.sparkSession
    number, current = table_parts(spark, path)
    if current and (None in current) != (partition is None):
        raise ValueError(f"{path}: written with other partitions")
    version = _new_version(number + 1)
    parts: Parts = dict.fromkeys(_write_parts(batch, partition, os.path.join(path, version)), version)
    shared = {part: current[part] for part in parts if part in current}
    if merge and shared:
        merged, rows = f"{version}-merged", read_parts(spark, path, {part: version for part in shared})
        _write_parts(merge(read_parts(spark, path, shared), rows), partition, os.path.join(path, merged))
        parts |= dict.fromkeys(shared, merged)
    if parts:
        _commit(spark, path, number + 1, current | parts)
    elif not current:
        return batch.limit(0)
    return read_parts(spark, path, current | parts)


def write_year_partition(df: DataFrame, path: str, year: int,
                         partition_col: str = "source_year") -> DataFrame:
    """Replace the partition of ``year`` with ``df``, which holds that year alone.

    Other partitions stay as they were.  Fails, changing nothing, if ``df`` has no row.
    Dynamic partition overwrite commits through a staging folder, so a rerun after a
    stop rewrites the same partition with the same rows.
    """
    written = Observation()
    (df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    if not written.get.get("rows"):
        raise ValueError(f"no row for {year}; nothing written")
    return df.sparkSession.read.parquet(path).where(F.col(partition_col) == year)


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Every batch row plus every target row whose key the batch lacks.

    For shared keys every non-key column takes the batch value, NULLs included; nothing
    is deleted, and applying the same batch again changes nothing.  Keys compare with
    NULL-safe equality, so a NULL key part matches itself.
    """
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(batch[k])
        cond = c if cond is None else cond & c
    kept = target.join(batch.select(*keys), cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_snapshot(batch: DataFrame, path: str, keys: list[str],
                    partition: str | None = None) -> DataFrame:
    """Merge ``batch`` by key into the dataset at ``path``; see :func:`merge_parts`."""
    return merge_parts(batch, path, partition, lambda current, rows: upsert_by_key(current, rows, keys))


def export_results(df: DataFrame, path: str, fmt: str) -> str:
    """Write ``df`` as CSV (with header), JSON Lines or Parquet under ``path``."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported export format: {fmt}")
    return path


def write_csv_per_key(df: DataFrame, path: str, key: str, order: str) -> None:
    """Write one CSV file with a header for each value of ``key``, in folders ``file=<value>``.

    A file holds all columns, sorted by ``order``.  One task writes a whole file, so the rows
    of a key must fit one; they may spill.  Text keeps its outer spaces.
    """
    (df.withColumn("file", F.col(key)).repartition("file").sortWithinPartitions("file", order)
     .write.mode("errorifexists").partitionBy("file")
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV back with declared types (ids stay text)."""
    return spark.read.schema(schema).option("header", True).csv(path)


def jdbc_upsert(batch: DataFrame, url: str, table: str, keys: list[str],
                properties: dict[str, str], batch_size: int = 5000) -> DataFrame:
    """Upsert ``batch`` into a relational table and return the table read back.

    The current table (if any) is read over JDBC, merged by key with Spark and written
    back with truncate-and-insert in bounded batches, so the table definition survives
    and a second identical load changes nothing.
    """
    spark = batch.sparkSession
    try:
        current = spark.read.jdbc(url, table, properties=properties)
        exists = True
    except Exception:  # table absent: the first load creates it
        exists = False
    if exists:
        # Reading and overwriting one JDBC table in a single job is unsafe, so the merged
        # rows are materialized reliably in the checkpoint folder first.
        checkpoint_root(spark)
        merged = upsert_by_key(current, batch, keys).checkpoint(eager=True)
        (merged.write.mode("overwrite").option("truncate", True)
         .option("batchsize", batch_size).jdbc(url, table, properties=properties))
    else:
        (batch.write.mode("errorifexists").option("batchsize", batch_size)
         .jdbc(url, table, properties=properties))
    return spark.read.jdbc(url, table, properties=properties)
