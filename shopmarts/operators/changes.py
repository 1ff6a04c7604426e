"""Applying a change log to a base table, and type-2 history of the versions.

A change log row carries an operation ('I' insert, 'U' update with the full new row,
'D' delete with only the key), a sequence number that orders all changes, and the row's
values. Delivery is at least once and may be out of order, so the latest sequence per
key wins, identical replays collapse, and a delete stays a marker: a late, older update
can never revive a deleted key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.operators.ordered import with_next

BASE_SEQ = -(2 ** 63)  # sorts before every change


def latest_per_key(rows: DataFrame, key: str, seq: str, columns: list[str]) -> DataFrame:
    """For each key, the row with the highest ``seq`` (values in ``columns``, op kept).
    ``max_by`` aggregates map-side, so a key with many changes costs one row per task."""
    winner = F.max_by(F.struct("op", *columns), F.col(seq))
    return (rows.groupBy(key).agg(winner.alias("_w"), F.max(seq).alias(seq))
            .select(key, seq, "_w.*"))


def apply_changes(base: DataFrame, changes: DataFrame, key: str, seq: str,
                  columns: list[str], op: str = "op") -> DataFrame:
    """Current state: base rows overridden by the latest change per key; keys whose latest
    change is a delete are absent."""
    b = base.select(key, F.lit(BASE_SEQ).cast("long").alias(seq), F.lit("B").alias("op"), *columns)
    c = changes.select(key, F.col(seq).cast("long").alias(seq), F.col(op).alias("op"), *columns)
    latest = latest_per_key(b.unionByName(c), key, seq, columns)
    return latest.where(F.col("op") != "D").select(key, *columns)


def version_history(base: DataFrame, changes: DataFrame, key: str, seq: str,
                    columns: list[str], valid_from: str, deleted_at: str,
                    bucket: Column | None = None) -> DataFrame:
    """Type-2 history: one row per version (the base row as version 0, then each distinct
    insert or update by sequence), valid from its ``valid_from`` until the next version's
    ``valid_from`` or an intervening delete's ``deleted_at``; open-ended if last.
    ``deleted_at`` is the commit time, which must ascend with ``seq``.

    Returns key, version_seq, the value columns, valid_from, valid_to, is_current.
    """
    versions_base = base.select(key, F.lit(0).cast("long").alias("version_seq"), F.lit("B").alias("_op"),
                                *columns, F.col(valid_from).alias("valid_from"),
                                F.lit(None).cast("timestamp_ntz").alias("_event_time"),
                                F.lit(None).cast("timestamp_ntz").alias("_commit"))
    distinct_changes = changes.dropDuplicates([seq])
    versions_changes = distinct_changes.select(
        key, F.col(seq).cast("long").alias("version_seq"), F.col("op").alias("_op"), *columns,
        F.col(valid_from).alias("valid_from"),
        F.when(F.col("op") == "D", F.col(deleted_at)).otherwise(F.col(valid_from)).alias("_event_time"),
        F.col(deleted_at).alias("_commit"))
    events = versions_base.unionByName(versions_changes)
    # Commit times ascend with the sequence, so their dates are valid scan buckets; the
    # base versions precede every change.
    bucket = bucket if bucket is not None else F.coalesce(
        F.to_date("_commit"), F.lit("0001-01-01").cast("date"))
    linked = with_next(events, [key], bucket, [F.col("version_seq")], ["_event_time", "version_seq"])
    return (linked.where(F.col("_op") != "D")
            .select(key, "version_seq", *columns, "valid_from",
                    F.col("next__event_time").alias("valid_to"),
                    F.col("next_version_seq").isNull().alias("is_current")))


def changed_keys(old: DataFrame, new: DataFrame, key: str, ignore: tuple[str, ...] = (), tolerance: float = 1e-9) -> DataFrame:
    """(key_value, change, old_rows, new_rows) for each key whose rows differ between two builds.

    All rows of a key are compared as a multiset, NULL equals NULL, and doubles may differ by the
    relative ``tolerance``. ``change`` is 'insert', 'delete' or 'update'. Rows meet by all their other
    values, and equal ones are paired in the order of their doubles, so a key with very many
    rows is spread over tasks.
    """
    columns = [(n, t) for n, t in new.dtypes if n not in ignore]
    exact = [n for n, t in columns if t not in ("double", "float")]
    doubles = F.array(*[F.col(n).cast("double") for n, t in columns if n not in exact]).cast("array<double>").alias("_doubles")

    def side(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(*exact, doubles, F.lit(is_new).alias("_new"))
    rows = side(old, False).unionByName(side(new, True)).repartition(*exact)
    place = F.row_number().over(Window.partitionBy(*exact, "_new").orderBy("_doubles"))
    a, b = F.max(F.when(~F.col("_new"), F.col("_doubles"))), F.max(F.when(F.col("_new"), F.col("_doubles")))
    pairs = rows.withColumn("_place", place).groupBy(*exact, "_place").agg(a.alias("_a"), b.alias("_b"))
    close = F.forall(F.arrays_zip("_a", "_b"), lambda x: x["_a"].eqNullSafe(x["_b"]) | F.coalesce(
        F.abs(x["_a"] - x["_b"]) <= tolerance * F.greatest(F.abs(x["_a"]), F.abs(x["_b"])), F.lit(False)))
    change = (F.when(F.col("old_rows") == 0, "insert").when(F.col("new_rows") == 0, "delete").otherwise("update"))
    return (pairs.groupBy(F.col(key).alias("key_value"))
            .agg(F.count("_a").alias("old_rows"), F.count("_b").alias("new_rows"),
                 F.bool_and(F.coalesce(close, F.lit(False))).alias("same"))
            .where("not same").select("key_value", change.alias("change"), "old_rows", "new_rows"))
