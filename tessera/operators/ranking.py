"""Exact global row positions, splits and batches without a single-partition window.

A global position (0-based rank) is computed in three steps, all distributed:

1. every row gets a *bucket* that is monotone in the sort order (leading bits
   of its hash for a random order, a quantile range for a value order);
2. rows are counted per bucket (a partial + final aggregate) and the running
   total of the small count table gives each bucket's offset;
3. the offset is joined back and ``row_number`` runs inside each bucket.

Step 3 windows over ``(group, bucket)``, so even a group holding a third of all
rows is spread over many tasks.  The count table has at most
``groups x buckets`` rows, which is what gets broadcast (AQE decides from its
measured size).  Nothing here depends on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.random import hash_u32

DEFAULT_BUCKETS = 4096


def _rank_in_buckets(df: DataFrame, by: Sequence[str], bucket: str, order: Sequence[str],
                     out: str, total: str | None) -> DataFrame:
    keys = list(by) + [bucket]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("__cnt").over(Window.partitionBy(*by)))
    offsets = offsets.drop("__cnt")
    within = Window.partitionBy(*keys).orderBy(*order)
    ranked = (df.join(offsets, keys, "inner")
              .withColumn(out, F.col("_off") + F.row_number().over(within) - 1)
              .drop("_off"))
    return ranked


def hash_rank(df: DataFrame, id_col: str, seed, *salt, by: Sequence[str] = (), out: str = "rank",
              total: str | None = None, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out``: the 0-based position of each row in a random order fixed by
    ``(seed, *salt, id)``, counted within each ``by`` group.  ``total`` names an
    optional column holding the group's row count."""
    h = hash_u32(seed, *salt, F.col(id_col))
    df = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h") * F.lit(n_buckets), 32))
    ranked = _rank_in_buckets(df, by, "_b", ["_h", id_col], out, total)
    return ranked.drop("_h", "_b")


def value_rank(df: DataFrame, order_col: str, by: Sequence[str] = (), out: str = "rank",
               total: str | None = None, rows_per_bucket: int = 1_000_000,
               max_buckets: int = 1024) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ascending ``order_col``
    (ties in any fixed order of the column itself), within each ``by`` group.

    One pass computes the row count and ``max_buckets`` quantiles of
    ``order_col``; ceil(n / rows_per_bucket) of them become the bucket
    boundaries, so buckets hold about ``rows_per_bucket`` rows at any size.
    Only the boundaries reach the driver.  Rows are bucketed by a JVM binary
    search over the boundaries.
    """
    probs = [i / max_buckets for i in range(1, max_buckets)]
    value = F.col(order_col).cast("double")
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(value, probs, 10 * max_buckets).alias("q")).first()
    n_buckets = max(1, min(max_buckets, -(-int(stats["n"] or 0) // rows_per_bucket)))
    q = [float(v) for v in (stats["q"] or [])]
    step = max_buckets // n_buckets
    bounds = sorted(set(q[step - 1::step][:n_buckets - 1])) if n_buckets > 1 else []
    df = df.withColumn("_b", _bucket_of(df, order_col, bounds))
    return _rank_in_buckets(df, by, "_b", [order_col], out, total).drop("_b")


def _bucket_of(df: DataFrame, order_col: str, bounds: list[float]) -> Column:
    """Number of sorted ``bounds`` below the value (0 for NULL)."""
    value = F.col(order_col).cast("double")
    if not bounds:
        return F.lit(0)
    if len(bounds) <= 16:
        return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < value))
    return _count_below(value, bounds, 0, len(bounds))


def _count_below(value: Column, bounds: list[float], lo: int, hi: int) -> Column:
    """Number of sorted ``bounds`` below ``value``, as a balanced tree of
    comparisons (a binary search that compiles into generated code)."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(F.lit(bounds[mid]) < value, _count_below(value, bounds, mid + 1, hi)).otherwise(
        _count_below(value, bounds, lo, mid))


def fraction_counts(fractions: Sequence[float]) -> Callable[[Column], list[Column]]:
    """Split sizes for fractions of n rows: each floored, then the leftover rows
    dealt one each from the first split on (integer arithmetic, no rounding)."""
    fr = [Fraction(str(f)) for f in fractions]

    def counts(n: Column) -> list[Column]:
        base = [F.floor(n * F.lit(f.numerator) / F.lit(f.denominator)).cast("long") for f in fr]
        left = n - sum(base[1:], base[0])
        return [b + F.when(left > F.lit(i), 1).otherwise(0) for i, b in enumerate(base)]

    return counts


def holdout_counts(test_fraction: float) -> Callable[[Column], list[Column]]:
    """Two-way sizes ``[n - ceil(f n), ceil(f n)]`` (train first, then test)."""
    f = Fraction(str(test_fraction))

    def counts(n: Column) -> list[Column]:
        test = F.ceil(n * F.lit(f.numerator) / F.lit(f.denominator)).cast("long")
        return [n - test, test]

    return counts


def split_cutoffs(keys: DataFrame, id_col: str, counts: Callable[[Column], list[Column]], seed, by: Sequence[str] = (),
                  n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per ``by`` group with ``_cutoffs``: hash and id of the first row of each split after the first.

    Rows are counted per hash bucket, which tells the buckets that splits end in; only
    their rows are put in order.  Splits that begin behind the last row have no cut-off.
    """
    hashed = keys.select(*by, F.col(id_col).alias("_id"), hash_u32(seed, "split", F.col(id_col)).alias("_h"))
    hashed = hashed.withColumn("_b", F.shiftright(F.col("_h") * F.lit(n_buckets), 32))
    group = Window.partitionBy(*by)
    sizes = hashed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n")).withColumns({
        "_total": F.sum("_n").over(group), "_before": F.sum("_n").over(group.orderBy("_b")) - F.col("_n")})
    ends, end = [], F.lit(0).cast("long")
    for size in counts(F.col("_total"))[:-1]:
        end = end + size
        ends.append(end)
    borders = sizes.select(*by, "_b", "_n", "_before", F.explode(F.array(*ends)).alias("_end"))
    borders = borders.where((F.col("_end") >= F.col("_before")) & (F.col("_end") < F.col("_before") + F.col("_n")))
    borders = borders.groupBy(*by, "_b").agg(F.collect_list(F.col("_end") - F.col("_before") + 1).alias("_places"))
    inside = hashed.join(F.broadcast(borders), [*by, "_b"])
    place = F.row_number().over(Window.partitionBy(*by, "_b").orderBy("_h", "_id")).cast("long")
    first = inside.withColumn("_place", place).select(*by, "_h", "_id", F.explode("_places").alias("_wanted"), "_place").where("_place = _wanted")
    return first.groupBy(*by).agg(F.collect_list(F.struct("_h", "_id")).alias("_cutoffs"))


def assign_split(df: DataFrame, id_col: str, names: Sequence[str],
                 counts: Callable[[Column], list[Column]], seed, by: Sequence[str] = (),
                 out: str = "split", n_buckets: int = DEFAULT_BUCKETS, keys: DataFrame | None = None) -> DataFrame:
    """Disjoint random split of exact sizes: ``counts(n)`` gives each split's size
    from the group's row count n; rows take splits in their hashed order.

    Rows stay where they are: each is compared with the cut-offs of its group, which are
    sent to every task, so ``by`` must name columns of few values.  ``keys`` may be a
    cheaper table with the same ids and ``by`` columns to find the cut-offs in.  Rows of
    one id get the same split.
    """
    cutoffs = split_cutoffs(df if keys is None else keys, id_col, counts, seed, by, n_buckets)
    joined = df.join(F.broadcast(cutoffs), list(by), "left") if by else df.crossJoin(F.broadcast(cutoffs))
    here = F.struct(hash_u32(seed, "split", F.col(id_col)).alias("_h"), F.col(id_col).alias("_id"))
    passed = F.when(F.col("_cutoffs").isNull(), 0).otherwise(F.size(F.filter("_cutoffs", lambda first: first <= here)))
    return joined.withColumn(out, F.array(*(F.lit(name) for name in names))[passed]).drop("_cutoffs")


def assign_batches(df: DataFrame, id_col: str, batch_size: int, seed, epoch: int = 1,
                   drop_last: bool = False, by: Sequence[str] = (), batch_col: str = "batch_id",
                   pos_col: str | None = None, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Deal rows into batches of ``batch_size`` in an order reshuffled per epoch,
    fixed by ``(seed, epoch, id)``.  With ``drop_last`` the short tail is
    removed; otherwise it forms the last, shorter batch."""
    ranked = hash_rank(df, id_col, seed, "batch", epoch, by=by, out="_r", total="_t",
                       n_buckets=n_buckets)
    if drop_last:
        ranked = ranked.filter(F.col("_r") < F.floor(F.col("_t") / batch_size) * batch_size)
    ranked = ranked.withColumn(batch_col, F.floor(F.col("_r") / batch_size).cast("int"))
    if pos_col:
        ranked = ranked.withColumn(pos_col, F.pmod(F.col("_r"), F.lit(batch_size)).cast("int"))
    return ranked.drop("_r", "_t")
