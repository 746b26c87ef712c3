"""Keyed table maintenance on plain Parquet: each operator returns the new
table state, to be written as a new version (see ``sources.sinks``).

Spark enforces no primary key on Parquet, so these operators take the key
columns explicitly and expect the source to hold one row per key (use
``latest_per_key`` first when a batch can repeat a key).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     order: Sequence[Column] | None = None) -> DataFrame:
    """Add source rows whose key the target lacks; existing rows win.

    When the source repeats a key, the first row under ``order`` is added.
    """
    src = source
    if order is not None:
        w = Window.partitionBy(*keys).orderBy(*order)
        src = src.withColumn("_ia_rn", F.row_number().over(w)).where("_ia_rn = 1").drop("_ia_rn")
    new = src.join(target.select(*keys), on=list(keys), how="left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str], stamp: dict[str, Column] | None = None,
           insert_when: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Merge ``source`` (one row per key) into ``target``.

    Matched rows take every ``update_cols`` value from the source, nulls
    included, and the ``stamp`` columns; unmatched source rows are inserted
    (when ``insert_when`` holds for them) with the same values, the stamp,
    and nulls elsewhere; other target rows are unchanged. Keys match when they
    are equal or both null, so applying a batch twice adds nothing. One full
    outer join reads each side once.
    """
    stamp = stamp or {}
    types = dict(target.dtypes)
    updated = [c for c in source.columns if c in set(update_cols)]
    src = source.select(*[F.col(k).alias(f"_up_k_{k}") for k in keys],
                        *[F.col(c).alias(f"_up_{c}") for c in updated], F.lit(True).alias("_up_m"))
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_up_k_{k}"))
    joined = target.withColumn("_up_t", F.lit(True)).join(src, same, "full")
    matched, is_new = F.col("_up_m").isNotNull(), F.col("_up_t").isNull()

    def value(c: str) -> Column:
        if c in keys:
            return F.when(is_new, F.col(f"_up_k_{c}")).otherwise(F.col(c)).cast(types[c]).alias(c)
        if c in stamp:
            return F.when(matched, stamp[c]).otherwise(F.col(c)).cast(types[c]).alias(c)
        if c in updated:
            return F.when(matched, F.col(f"_up_{c}")).otherwise(F.col(c)).cast(types[c]).alias(c)
        return F.col(c)

    out = joined.select(*[value(c) for c in target.columns], is_new.alias("_up_new"))
    if insert_when is not None:
        out = out.where(~F.col("_up_new") | insert_when(out))
    return out.drop("_up_new")


def update_matched(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                   set_cols: dict[str, Column]) -> DataFrame:
    """Set ``set_cols`` on target rows whose key appears in ``changes``;
    other rows and unknown keys are left alone."""
    marks = changes.select(*keys).distinct().withColumn("_um_m", F.lit(True))
    joined = target.join(marks, on=list(keys), how="left")
    hit = F.col("_um_m").isNotNull()
    return joined.select(*[
        (F.when(hit, set_cols[c]).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c))
        for c in target.columns])


def delete_by_key(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not listed in ``doomed``."""
    return target.join(doomed.select(*keys).where(
        F.coalesce(*[F.col(k).isNotNull() for k in keys])), on=list(keys), how="left_anti")


def assign_surrogate_keys(target: DataFrame, new_rows: DataFrame, id_col: str,
                          order: Sequence[Column]) -> DataFrame:
    """Give ``new_rows`` fresh ids above every id of ``target``, in ``order``.

    The numbering window has no partition key, so it runs in one task: use
    it for small batches of new dimension rows, never for fact tables.
    """
    top = target.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_sk_top")).scalar()
    w = Window.orderBy(*order)
    return (new_rows.withColumn("_sk_n", F.row_number().over(w))
            .withColumn(id_col, (top + F.col("_sk_n")).cast("bigint"))
            .drop("_sk_n"))
