"""Table preparation operators: group statistics, imputation, encoding, scaling.

Fitted state (group statistics, vocabularies, scaler statistics) is always a
small DataFrame kept apart from applying it, so it can be stored and reused for
scoring and so that statistics can be fitted on training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIP_PATTERN = r"^[ \t]+|[ \t]+$"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` keeps tabs)."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def group_stat(df: DataFrame, keys: Sequence[str], col: str, stat: str, out: str) -> DataFrame:
    """Per-group ``mean`` or exact ``median`` of the non-null values of ``col``.

    The result has one row per group; rows with a NULL key form no group that
    can be joined back.  Mean is a partial/final hash aggregate.  The exact
    median keeps a value -> count map per group (merged map-side), so its
    buffer grows with the distinct values of a group, not its rows; for
    high-cardinality values use :func:`approx_group_median`.
    """
    agg = F.avg(col) if stat == "mean" else F.median(col)
    return df.groupBy(*keys).agg(agg.alias(out))


def approx_group_median(df: DataFrame, keys: Sequence[str], col: str, out: str,
                        accuracy: int = 10000) -> DataFrame:
    """Per-group approximate median with a fixed-size sketch per group: the
    returned value is an input value whose rank is within ``n / accuracy`` of
    the exact median's rank."""
    return df.groupBy(*keys).agg(F.percentile_approx(col, 0.5, accuracy).alias(out))


def attach_group_stat(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-group statistics onto every row; the row count is unchanged."""
    return df.join(stats, list(keys), "left")


def impute_group_mean(df: DataFrame, keys: Sequence[str], col: str, mean_col: str) -> DataFrame:
    """Fill NULLs of ``col`` with its group's mean and keep the mean as a feature."""
    stats = group_stat(df, keys, col, "mean", mean_col)
    out = attach_group_stat(df, stats, keys)
    return out.withColumn(col, F.coalesce(F.col(col), F.col(mean_col)))


def impute_group_median(df: DataFrame, keys: Sequence[str], col: str,
                        approximate: bool = False) -> DataFrame:
    """Fill NULLs of ``col`` with its group's median rounded half to even; a group
    with no values leaves the NULL in place."""
    stats = (approx_group_median(df, keys, col, "_median") if approximate
             else group_stat(df, keys, col, "median", "_median"))
    out = attach_group_stat(df, stats, keys)
    return (out.withColumn(col, F.coalesce(F.col(col), F.bround(F.col("_median").cast("double"), 0)))
            .drop("_median"))


def collapse_categories(col: Column, keep: Sequence[str], other: str = "other") -> Column:
    """Values outside ``keep`` (NULL included) become ``other``."""
    return F.when(col.isin(list(keep)), col).otherwise(F.lit(other))


def fit_vocabularies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Vocabularies of several category columns in one aggregate: a one-row
    table with, per column, its distinct non-null values sorted by code point.
    Each task keeps only its local distinct values before the shuffle, so the
    cost is bounded by the categories, not the rows."""
    return df.agg(*[F.array_sort(F.collect_set(c)).alias(f"{c}__vocab") for c in cols])


def encode_with_vocabularies(df: DataFrame, vocab: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each category by its 0-based index in its vocabulary (NULL when
    unseen); the one-row vocabulary table is broadcast."""
    joined = df.crossJoin(F.broadcast(vocab))
    for c in cols:
        idx = F.array_position(F.col(f"{c}__vocab"), F.col(c))
        joined = joined.withColumn(c, F.when(idx > 0, (idx - 1).cast("int")))
    return joined.drop(*[f"{c}__vocab" for c in cols])


def fit_scaler(df: DataFrame, cols: Sequence[str], ddof: int = 1) -> DataFrame:
    """One-row table of mean and standard deviation per column, over non-null
    values, computed in double.  ``ddof=1`` is the sample deviation (divide by
    n - 1), ``ddof=0`` the population deviation."""
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), sd(x).alias(f"{c}__sd")]
    return df.agg(*aggs)


def standardize_columns(df: DataFrame, stats: DataFrame, cols: Sequence[str],
                        out: str = "features") -> DataFrame:
    """Add ``out``: the array of ``(x - mean) / sd`` for ``cols`` in order.  NULL
    stays NULL and a zero or missing deviation gives NULL.  ``stats`` is the one
    row from :func:`fit_scaler`, broadcast to every task."""
    joined = df.crossJoin(F.broadcast(stats))
    z = [F.try_divide(F.col(c).cast("double") - F.col(f"{c}__mean"), F.col(f"{c}__sd")) for c in cols]
    stat_cols = [f"{c}__{k}" for c in cols for k in ("mean", "sd")]
    return joined.withColumn(out, F.array(*z)).drop(*stat_cols)


def one_hot(col: Column, depth: int, offset: int = 0) -> Column:
    """Integer indicator array of width ``depth`` with 1 at ``col - offset``; a
    NULL or out-of-range value gives all zeros."""
    return F.transform(F.sequence(F.lit(0), F.lit(depth - 1)),
                       lambda i: F.when(i == (col - F.lit(offset)), 1).otherwise(0))


def zip_by_id(left: DataFrame, right: DataFrame, id_col: str, strict: bool = False) -> DataFrame:
    """Put two tables that hold the same ids side by side.

    When an id is on one side only or more than once on either side the job
    fails: it raises with ``strict``, else it returns no rows.  The check is a
    full outer join of per-id counts plus one probe for a bad id, distributed.
    """
    lcount = left.groupBy(id_col).agg(F.count(F.lit(1)).alias("_ln"))
    rcount = right.groupBy(id_col).agg(F.count(F.lit(1)).alias("_rn"))
    bad = (lcount.join(rcount, id_col, "full_outer")
           .where(F.col("_ln").isNull() | F.col("_rn").isNull() | (F.col("_ln") > 1) | (F.col("_rn") > 1)))
    joined = left.join(right, id_col, "inner")
    if bad.limit(1).count():
        if strict:
            raise ValueError(f"tables are not aligned on {id_col}")
        return joined.limit(0)
    return joined
