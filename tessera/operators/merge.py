"""Keep-the-latest merges into persisted, partitioned tables.

``latest_per_key`` reduces rows to one per key, the greatest by an ordering
(ties broken by the remaining columns, so the result never depends on arrival
order).  ``merge_latest`` folds new rows into a table of immutable versions: only the
parts that the new rows touch are read and written anew, and become current
together at the end.  Because "keep the greatest" is associative,
commutative and idempotent, merging in any batching or order, or merging the
same rows twice, gives the same table; a merge that fails midway leaves the old
version, and its replay is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.snapshots import MAX_FOLDERS, current_parts, part_label, read_parts, replace_parts

#: Tasks that write one part, so that a large month or run isn't one task's work.
WRITERS = 4


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` then by the other columns.

    A hash aggregate with a partial (map-side) stage: each task keeps only its
    local winner per key before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_w")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def bucket(spark: SparkSession, path: str, columns: Sequence[str], buckets: int) -> Column:
    """A part name like ``5of16`` by a hash of ``columns``, for tables without a natural partition column.

    A table keeps the number of buckets that it began with, whatever ``buckets`` says later.
    """
    known = next(iter(current_parts(spark, path)), None)
    n = int(known.split("of")[1]) if known else buckets
    return F.concat(F.pmod(F.xxhash64(*columns), F.lit(n)).cast("string"), F.lit(f"of{n}"))


def merge_latest(spark: SparkSession, path: str, new_rows: DataFrame, keys: Sequence[str],
                 order: Sequence[str], partition_by: str, schema: str) -> DataFrame:
    """Merge ``new_rows`` into the table at ``path`` keeping the latest row per key.

    ``partition_by`` must be one of ``keys`` (or derived from them, so a key
    never changes its part).  The touched parts' names are collected, so that
    only their files are read.  Returns the merged rows of the touched parts, read back
    from what was written.
    """
    held = current_parts(spark, path)
    touched = {r[0] for r in new_rows.select(part_label([partition_by])).distinct().collect()}
    if not touched:
        return spark.createDataFrame([], schema).select(*new_rows.columns)
    rewritten = touched | held.keys() if len(set(held.values())) >= MAX_FOLDERS else touched
    old = read_parts(spark, path, schema, [partition_by], rewritten & held.keys()).select(*new_rows.columns)
    merged = latest_per_key(old.unionByName(new_rows), keys, order)
    spread = merged.repartition(partition_by, F.pmod(F.xxhash64(*keys), F.lit(WRITERS)))
    folder = replace_parts(spark, path, spread, [partition_by], rewritten)
    written = spark.read.schema(schema).parquet(f"{path}/data/{folder}").select(*new_rows.columns)
    return written.where(part_label([partition_by]).isin(list(touched)))


def read_merged(spark: SparkSession, path: str, columns: Sequence[str], schema: str, partition_by: str) -> DataFrame:
    """The current version of a merged table."""
    return read_parts(spark, path, schema, [partition_by]).select(*columns)
