"""State of a stream that merges itself, so that any number of batches leaves few folders.

Every batch writes its state rows to a slot of level 0. When all slots of a level are full, they are
merged into one slot of the next level, and their folders are used again. The slots that
make up the first n batches follow from the digits of n, so there is no list to keep. A replayed batch
writes the same slots again and never touches one that it has to read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duebook.session import bounded_broadcast

# Slots of a level, and folders that each slot is spread over, by ledger.
SLOTS = 8
BUCKETS = 64


def slots_of(batches: int) -> list[tuple[int, int]]:
    """The (level, slot) pairs that together hold the first ``batches`` batches."""
    level, out = 0, []
    while batches:
        out += [(level, slot) for slot in range(batches % SLOTS)]
        level, batches = level + 1, batches // SLOTS
    return out


def _bucket() -> Column:
    return F.pmod(F.xxhash64("ledger_id"), F.lit(BUCKETS)).cast("int")


@dataclass
class StreamState:
    """State rows with a ``ledger_id`` under ``root``; ``merge`` combines the rows of several batches."""

    root: str
    merge: Callable[[DataFrame], DataFrame]

    def _read(self, spark: SparkSession, slots: list[tuple[int, int]], schema: T.StructType) -> DataFrame:
        if not slots:
            return spark.createDataFrame([], schema)
        whole = T.StructType([*schema, *[T.StructField(c, T.IntegerType()) for c in ("level", "slot", "bucket")]])
        return spark.read.schema(whole).option("basePath", self.root).parquet(*[f"{self.root}/level={level}/slot={slot}" for level, slot in slots])

    def _write(self, rows: DataFrame, level: int, slot: int) -> None:
        (rows.withColumn("bucket", _bucket()).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("bucket").parquet(f"{self.root}/level={level}/slot={slot}"))

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Store the state of a batch and return it read back."""
        spark, level, number = rows.sparkSession, 0, batch_id
        self._write(rows, 0, batch_id % SLOTS)
        stored = self._read(spark, [(0, batch_id % SLOTS)], rows.schema).select(*rows.columns)
        while number % SLOTS == SLOTS - 1:
            full = self._read(spark, [(level, slot) for slot in range(SLOTS)], rows.schema)
            level, number = level + 1, number // SLOTS
            self._write(self.merge(full.select(*rows.columns)), level, number % SLOTS)
        return stored

    def of_ledgers(self, batch_id: int, ledgers: DataFrame, schema: T.StructType) -> DataFrame:
        """The merged state of the given ledgers up to and with a batch."""
        return self.merge(self.rows_of_ledgers(batch_id, ledgers, schema))

    def rows_of_ledgers(self, batch_id: int, ledgers: DataFrame, schema: T.StructType) -> DataFrame:
        """The state rows of the given ledgers as they are stored; only their buckets are read."""
        buckets = [r[0] for r in ledgers.select(_bucket()).distinct().collect()]
        rows = self._read(ledgers.sparkSession, slots_of(batch_id + 1), schema)
        if "bucket" in rows.columns:
            rows = rows.where(F.col("bucket").isin(buckets)).select(*schema.names)
        return rows.join(bounded_broadcast(ledgers), "ledger_id", "left_semi")
