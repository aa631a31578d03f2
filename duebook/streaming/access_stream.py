"""Streaming login audit: decisions for access requests as they arrive.

The roster is a fixed snapshot joined to the stream (stream-static join, roster side
broadcast after a size check). Decisions go to a Parquet file sink whose commit log makes
each micro-batch land exactly once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook import config
from duebook.operators import access, roster
from duebook.session import bounded_broadcast
from duebook.sources import tables


def request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(tables.ACCESS_REQUESTS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_audit(requests: DataFrame, roster_snapshot: DataFrame, table_path: str, checkpoint: str,
                suffixes: Iterable[str] = config.ALLOWED_SUFFIXES, admin_email: str = config.ADMIN_EMAIL,
                available_now: bool = True) -> StreamingQuery:
    """Append one decision per arriving request to the audit table."""
    lookup = bounded_broadcast(
        roster.first_entries(roster_snapshot).select("email", "name", "role").withColumn("_hit", F.lit(True))
    )
    decided = access.access_audit(requests, roster_snapshot, suffixes, admin_email, lookup=lookup)
    writer = (
        decided.drop("requested_at").writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_audit(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("request_id", "email", "outcome", "name", "role", "is_admin")
