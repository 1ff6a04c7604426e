"""Per-key ordered scans that never put a whole key into one task.

A window partitioned by a key alone sends every row of that key to one task; one
customer, user or stock row may hold a large share of all rows. These operators split
each key's ordered sequence into time (or sequence) buckets that ascend with the order:

1. a window partitioned by (key, bucket) does the row-level work inside a bucket;
2. a per-(key, bucket) aggregate summarizes each bucket in one row;
3. a window over those summaries (one row per bucket, bounded by the number of buckets
   per key, not by the data volume) carries values across bucket boundaries;
4. a join on (key, bucket) brings the carried values back to the rows.

``order`` lists plain column expressions sorted ascending (NULL first), which is also
how their struct compares when a bucket's first or last row is picked. ``bucket`` must be
non-decreasing in ``order`` within a key. NULL keys are not supported; callers filter
them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_B, bucket)


def _order_struct(order: list[Column]) -> Column:
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])


def with_previous(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                  columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the same key in
    ``order`` (NULL for the key's first row)."""
    d = _with_bucket(df, bucket)
    w_in = Window.partitionBy(*keys, _B).orderBy(*order)
    for c in columns:
        d = d.withColumn(f"_in_{c}", F.lag(c).over(w_in))
    d = d.withColumn("_first_in_bucket", F.row_number().over(w_in) == 1)
    last = (d.groupBy(*keys, _B)
            .agg(F.max_by(F.struct(*columns), _order_struct(order)).alias("_last")))
    w_b = Window.partitionBy(*keys).orderBy(_B)
    carried = last.select(*keys, _B, F.lag("_last").over(w_b).alias("_carry"))
    out = d.join(carried, [*keys, _B], "inner")
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_first_in_bucket"), F.col("_carry")[c])
                             .otherwise(F.col(f"_in_{c}")))
    return out.drop(_B, "_first_in_bucket", "_carry", *[f"_in_{c}" for c in columns])


def with_next(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
              columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>``: the value of ``c`` on the following row of the same key in
    ``order`` (NULL for the key's last row)."""
    d = _with_bucket(df, bucket)
    w_in = Window.partitionBy(*keys, _B).orderBy(*order)
    w_rev = Window.partitionBy(*keys, _B).orderBy(*[o.desc() for o in order])
    for c in columns:
        d = d.withColumn(f"_in_{c}", F.lead(c).over(w_in))
    d = d.withColumn("_last_in_bucket", F.row_number().over(w_rev) == 1)
    first = (d.groupBy(*keys, _B)
             .agg(F.min_by(F.struct(*columns), _order_struct(order)).alias("_first")))
    w_b = Window.partitionBy(*keys).orderBy(_B)
    carried = first.select(*keys, _B, F.lead("_first").over(w_b).alias("_carry"))
    out = d.join(carried, [*keys, _B], "inner")
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_last_in_bucket"), F.col("_carry")[c])
                             .otherwise(F.col(f"_in_{c}")))
    return out.drop(_B, "_last_in_bucket", "_carry", *[f"_in_{c}" for c in columns])


def with_running(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                 sums: dict[str, Column], row_number: str = "row_number") -> DataFrame:
    """Add a 1-based ``row_number`` within the key in ``order`` and, for each entry of
    ``sums``, the running sum of that expression over this and all earlier rows."""
    d = _with_bucket(df, bucket)
    for name, expr in sums.items():
        d = d.withColumn(f"_v_{name}", expr)
    w_in = (Window.partitionBy(*keys, _B).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_rn_in", F.row_number().over(Window.partitionBy(*keys, _B).orderBy(*order)))
    for name in sums:
        d = d.withColumn(f"_run_in_{name}", F.sum(f"_v_{name}").over(w_in))
    totals = d.groupBy(*keys, _B).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    w_before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *keys, _B,
        F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_n_before"),
        *[F.sum(f"_t_{n}").over(w_before).alias(f"_before_{n}") for n in sums])
    out = d.join(carried, [*keys, _B], "inner").withColumn(
        row_number, (F.col("_n_before") + F.col("_rn_in")).cast("long"))
    for name in sums:
        out = out.withColumn(name, F.when(
            F.col(f"_before_{name}").isNull(), F.col(f"_run_in_{name}"))
            .otherwise(F.col(f"_before_{name}") + F.coalesce(F.col(f"_run_in_{name}"), F.lit(0))))
    drop = [_B, "_rn_in", "_n_before"] + [f"_{p}_{n}" for n in sums for p in ("v", "run_in", "before")]
    return out.drop(*drop)


def with_last_marked(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                     mark: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` taken from the latest row at or before this one (same key,
    in ``order``) where ``mark`` holds; NULL before the first marked row.
    ``value`` must be non-decreasing in ``order`` (for example the row's own time)."""
    d = _with_bucket(df, bucket).withColumn("_mv", F.when(mark, value))
    w_in = (Window.partitionBy(*keys, _B).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in", F.max("_mv").over(w_in))
    per_bucket = d.groupBy(*keys, _B).agg(F.max("_mv").alias("_bm"))
    w_before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, _B, F.max("_bm").over(w_before).alias("_carry"))
    return (d.join(carried, [*keys, _B], "inner")
            .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
            .drop(_B, "_mv", "_in", "_carry"))
