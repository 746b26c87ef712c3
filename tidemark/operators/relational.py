"""Relational helpers: joins with null-aware or size-checked semantics,
division, ties at the top, shares, correlation and multi-grain aggregates.

None of these gathers a group into one task: "top" rows are found by
comparing with a scalar subquery, and grains are re-aggregated from partial
sums rather than from raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in_join(left: DataFrame, right: DataFrame, col: str, right_col: str | None = None
                ) -> DataFrame:
    """SQL ``NOT IN``: left rows whose ``col`` is not among ``right``'s values;
    a single null on the right empties the result, a null on the left never
    qualifies."""
    rc = right_col or col
    values = right.select(F.col(rc).alias(col))
    has_null = values.where(F.col(col).isNull()).exists()
    return (left.where(F.col(col).isNotNull())
                .join(values.where(F.col(col).isNotNull()), on=col, how="left_anti")
                .where(~has_null))


def relational_division(pairs: DataFrame, required: DataFrame, entity: str, item: str
                        ) -> DataFrame:
    """Entities linked (in ``pairs``) to every distinct ``item`` of
    ``required``; repeated pairs count once; an empty requirement gives none."""
    need = required.select(item).distinct()
    n_need = need.agg(F.count(F.lit(1))).scalar()
    have = pairs.select(entity, item).distinct().join(need, on=item, how="left_semi")
    return (have.groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") == n_need).select(entity))


def rows_tied_at_top(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum (RANK() = 1)."""
    return df.where(F.col(measure) == df.agg(F.max(measure)).scalar())


def conditional_share(df: DataFrame, cond: Column, keys: Sequence[str] = (),
                      denominator: Column | None = None) -> DataFrame:
    """Count of rows meeting ``cond`` and its percentage of all rows (or of the
    rows counted by ``denominator``), per ``keys``, in one pass."""
    den = F.count(F.lit(1)) if denominator is None else F.count(denominator)
    hits = F.count_if(cond)
    aggs = [hits.alias("hits"), F.try_divide(F.lit(100.0) * hits, den.cast("double")).alias("pct")]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def pearson_corr(x: str, y: str) -> Column:
    """Sample Pearson correlation that is null (not an error) for fewer than
    two rows or a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def multi_grain_mean(df: DataFrame, value: Column, grains: dict[str, Sequence[Column]]
                     ) -> dict[str, DataFrame]:
    """Row count and mean of ``value`` at several grains from one scan.

    The finest grain (the first) keeps sum, non-null count and row count;
    coarser grains re-aggregate those partials, so each is weighted by row,
    not a mean of means.
    """
    names = list(grains)
    finest = grains[names[0]]
    part = df.groupBy(*finest).agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"),
                                   F.count(value).alias("_n"))
    out = {}
    for name in names:
        g = part if name == names[0] else part.groupBy(*grains[name]).agg(
            F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        out[name] = g.select(*[c for c in g.columns if not c.startswith("_")],
                             F.col("_rows").alias("rows"),
                             F.try_divide(F.col("_sum"), F.col("_n").cast("double")).alias("mean"))
    return out


def propagate_master(df: DataFrame, key: str, is_master: Column, cols: Sequence[str],
                     order: Sequence[Column]) -> DataFrame:
    """Attach to every row the ``cols`` of its key's master row (the greatest
    master under ``order``), whatever the row order; null without a master.

    The masters are reduced per key with a partial aggregate and joined back,
    so a key with very many rows never sorts in one task.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    masters = df.where(is_master).groupBy(key).agg(best.alias("_m")).select(
        key, *[F.col(f"_m.{c}").alias(f"master_{c}") for c in cols])
    return df.join(masters, on=key, how="left")
