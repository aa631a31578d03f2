"""Streaming spreadsheet intake: decode each new export once as it lands.

The file source remembers which input files it has handed out (in the checkpoint), and
each micro-batch writes its decoded rows and its file checks into a folder named after the
batch, overwritten if the batch is replayed. A file path already checked by an earlier
batch is skipped, so a re-delivered export is not decoded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from duebook.session import passing_tables, path_exists
from duebook.sources import tables, xlsx


# Fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def stored_file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a stored-workbook table (file_path, modified_at, content) as a stream."""
    reader = spark.readStream.schema(tables.WORKBOOKS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def xlsx_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of .xlsx files as a stream of (file_path, modified_at, content)."""
    df = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
          .option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(folder))
    return df.selectExpr("path AS file_path", "modificationTime AS modified_at", "content")


def _ingest_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    spark = batch.sparkSession
    checks_root = f"{out_root}/checks"
    files = batch.select("file_path", "content").dropDuplicates(["file_path"])
    if path_exists(spark, checks_root):
        seen = spark.read.parquet(checks_root).where(f"batch < {batch_id}").select("file_path")
        files = files.join(seen, "file_path", "left_anti")
    with passing_tables(spark):
        rows, checks = xlsx.read_workbooks(files)
        checks.write.mode("overwrite").parquet(f"{checks_root}/batch={batch_id}")
        rows.write.mode("overwrite").parquet(f"{out_root}/rows/batch={batch_id}")


def start_ingest(files: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode arriving workbooks into ``out_root/rows`` and record each file's check (with
    the missing headers of rejected files) in ``out_root/checks``."""
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: _ingest_batch(df, i, out_root)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/rows").select(*xlsx.ROW_SCHEMA.names)


def read_checks(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/checks")
