"""State of many batches stays in few folders and equals the sum of all batches, replays included."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from duebook.streaming import state


def test_slots_cover_all_batches_once():
    for n in range(1200):
        assert sum(state.SLOTS**level for level, _ in state.slots_of(n)) == n
        # What batch n writes is never part of what it has to read.
        assert (0, n % state.SLOTS) not in state.slots_of(n)


def test_a_hundred_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(state, "BUCKETS", 2)
    kept = state.StreamState(scratch, lambda rows: rows.groupBy("ledger_id").agg(F.sum("n").alias("n")))
    rows = spark.range(4).coalesce(1).selectExpr("id AS ledger_id", "id + 1 AS n")
    for batch in range(100):
        new = kept.add(batch, rows.withColumn("n", F.col("n") * (batch + 1)))
        if batch in (7, 63, 70):  # a batch that failed after writing is run again
            new = kept.add(batch, rows.withColumn("n", F.col("n") * (batch + 1)))
        if batch in (0, 7, 8, 63, 64, 99):
            total = (batch + 1) * (batch + 2) // 2
            found = kept.of_ledgers(batch, new.select("ledger_id").where("ledger_id < 3"), new.schema)
            assert {tuple(r) for r in found.collect()} == {(i, (i + 1) * total) for i in range(3)}
    assert len(glob.glob(f"{scratch}/**/*.parquet", recursive=True)) <= 2 * state.SLOTS * 3


def test_unmerged_state_of_no_rows(spark, scratch):
    kept = state.StreamState(scratch, lambda rows: rows)
    new = kept.add(0, spark.createDataFrame([], "ledger_id long, n long"))
    assert new.count() == 0 and kept.of_ledgers(0, new.select("ledger_id"), new.schema).count() == 0
