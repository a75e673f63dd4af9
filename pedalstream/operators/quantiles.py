"""Exact lower quantiles that scale with rows: a histogram, then a running count.

Rows are first counted per (group, value) with map-side combining, so a hot
group with a third of all rows shrinks to its distinct values before any
shuffle.  A running count over each group's sorted distinct values then finds,
for each q, the smallest value v with at least ``ceil(q * n)`` of the group's n
values at or below v -- an actual value, never an interpolation.  The count runs
over ranges of values in parallel, so groups may be many and small, few and
large, or one whole table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Value ranges for each doubling of a value: a range spans about 2% of its values' size.
RANGES_PER_DOUBLING = 32

_C, _CUM, _N, _V = "_qc", "_qcum", "_qn", "_qv"


def _fraction(q: float | Fraction) -> Fraction:
    f = Fraction(q).limit_denominator(1_000_000) if not isinstance(q, Fraction) else q
    if not 0 < f <= 1:
        raise ValueError(f"quantile must be in (0, 1], got {q}")
    return f


def value_histogram(df: DataFrame, by: list[str], value: Column, keep_null: bool = False) -> DataFrame:
    """``by`` columns, ``_qv`` (the value) and ``_qc`` (its count).

    NULL values are left out unless ``keep_null``, which keeps one NULL row per
    group so that groups without values survive (with a count of 0).
    """
    values = df.select(*by, value.alias(_V))
    if not keep_null:
        values = values.where(F.col(_V).isNotNull())
    return values.groupBy(*by, _V).agg(F.count(F.lit(1)).alias(_C))


def value_range(value: Column) -> Column:
    """A number that never falls as the number ``value`` rises, equal for values close to each other."""
    v = value.cast("double")
    place = F.floor(F.signum(v) * F.log2(F.abs(v) + 1) * RANGES_PER_DOUBLING)
    # Not-a-number sorts above infinity, with which it shares the last range.
    return F.when(F.isnan(v), F.lit(2**63 - 1)).otherwise(place)


def running_counts(hist: DataFrame, by: list[str]) -> DataFrame:
    """Add ``_qcum`` (count at or below the value) and ``_qn`` (group total).

    Counts run within each range of a group's values and are then shifted by the
    totals of the ranges below it, so no task sorts all values of a group, and a
    window over a whole group sees one row per range.  The ranges follow from the
    values alone: nothing is sampled or written first, and both uses of the
    histogram read one shuffle.

    Group and range form one column, as its parts may be NULL but it never is:
    the join needs no other partitioning than the counts have.
    """
    v, cell = F.col(_V), F.col("_cell")
    keys = [cell[k].alias(k) for k in by]
    ranged = hist.select(F.struct(*by, value_range(v).alias("_range")).alias("_cell"), _V, _C).repartition("_cell")
    inside = Window.partitionBy("_cell").orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_within", F.sum(F.when(v.isNotNull(), F.col(_C)).otherwise(0)).over(inside))
    totals = ranged.groupBy("_cell").agg(F.max("_within").alias("_total"))
    group = Window.partitionBy(*[cell[k] for k in by])
    below = group.orderBy(cell["_range"]).rowsBetween(Window.unboundedPreceding, -1)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_cell", F.coalesce(F.sum("_total").over(below), F.lit(0)).alias("_below"), F.sum("_total").over(whole).alias(_N)
    )
    return ranged.join(offsets, "_cell").select(*keys, _V, _C, (F.col("_below") + F.col("_within")).alias(_CUM), _N)


def short_running_counts(hist: DataFrame, by: list[str], within: list[str]) -> DataFrame:
    """:func:`running_counts` per group of ``by`` and ``within``, for many groups with few distinct values each.

    Each group is sorted whole, after one shuffle by ``within``.  The sort spills, so a
    large group is slower but not too large.
    """
    group = Window.partitionBy(*within, *by)
    up_to = group.orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.repartition(*within).select("*", F.sum(_C).over(up_to).alias(_CUM), F.sum(_C).over(group).alias(_N))


def lower_quantile_expr(q: float | Fraction) -> Column:
    """Aggregate over running counts: smallest value with ``cum >= ceil(q * n)``."""
    f = _fraction(q)
    reached = F.col(_CUM) * F.lit(f.denominator) >= F.col(_N) * F.lit(f.numerator)
    return F.min(F.when(reached & (F.col(_N) > 0), F.col(_V)))


def lower_quantiles(
    df: DataFrame,
    by: list[str],
    value: Column,
    quantiles: dict[str, float | Fraction],
    count_name: str = "n",
    keep_empty_groups: bool = False,
) -> DataFrame:
    """One row per group with its value count and each requested lower quantile.

    With ``keep_empty_groups`` a group whose values are all NULL still gives a
    row, with a count of 0 and NULL quantiles.
    """
    ranked = running_counts(value_histogram(df, by, value, keep_empty_groups), by)
    aggs = [F.max(_N).alias(count_name)]
    aggs += [lower_quantile_expr(q).alias(name) for name, q in quantiles.items()]
    if by:
        return ranked.groupBy(*by).agg(*aggs)
    return ranked.agg(*aggs)


def lower_median(df: DataFrame, by: list[str], value: Column, empty: float | None = 0) -> DataFrame:
    """Exact lower median (the ``ceil(n/2)``-th smallest value) per group, as DOUBLE.

    Groups whose values are all NULL get ``empty`` (0 by default, as the
    published metrics use).
    """
    out = lower_quantiles(df, by, value, {"median": 0.5}, keep_empty_groups=True)
    median = F.col("median").cast("double")
    if empty is not None:
        median = F.coalesce(median, F.lit(float(empty)))
    return out.select(*by, "n", median.alias("median"))
