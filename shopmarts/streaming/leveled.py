"""Keyed tables that a stream keeps current at a cost that follows the changes.

Every micro-batch adds the rows it changed. Level k of the table holds the merged rows of
2**k batches in a row, or is out of use, as bit k of the number of stored batches says. A new
batch is merged with the levels below the first free one and stored there, like a carry when
counting up. So no more than log2(batches) levels exist, each with one row per key, and a row is
rewritten log2(batches) times at most, however long the history gets.

A batch only overwrites a level that is out of use. If the job stops before the new count of
batches is stored, readers still see the table as of the batch before, and the repeated batch
finds everything that it read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.streaming.common import read_or_empty


class LeveledTable:
    """Rows of ``schema`` below ``path``; ``newest`` reduces rows to the valid one per key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, newest: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.newest = spark, path, schema, newest

    def _level(self, number: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/level-{number}")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a micro-batch; batches are numbered from 0 without gaps."""
        level = (~batch_id & batch_id + 1).bit_length() - 1
        merged = reduce(DataFrame.unionByName, (self._level(k) for k in range(level)), rows)
        self.newest(merged).write.mode("overwrite").parquet(f"{self.path}/level-{level}")
        (self.spark.createDataFrame([(batch_id + 1,)], "batches long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/batches-{batch_id % 2}"))

    def batches(self) -> int:
        """How many batches are stored."""
        return max((row.batches for side in (0, 1)
                    for row in read_or_empty(self.spark, f"{self.path}/batches-{side}", "batches long").collect()), default=0)

    def read(self, *others: DataFrame) -> DataFrame:
        """The valid row per key among all batches and ``others``."""
        count = self.batches()
        levels = [self._level(k) for k in range(count.bit_length()) if count >> k & 1]
        empty = self.spark.createDataFrame([], self.schema)
        return self.newest(reduce(DataFrame.unionByName, [*levels, *others] or [empty]))
