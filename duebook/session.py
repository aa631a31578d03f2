"""Session helpers: the shared work folder, stored intermediates and size-checked broadcasts."""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bounds under which a lookup side is broadcast; larger sides use a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_TEXT_BYTES = 64 << 20

# Folders that ``store`` made since the innermost ``passing_tables`` block began.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing_tables", default=None)


def builder(app_name: str = "duebook", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs assume (UTC, AQE, no web UI)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and streaming progress go there, so that they survive the loss of
    an executor. The setting must be present; set it on the session where it is unset.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder."""
    return f"{work_dir(spark)}/duebook/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Used where a result feeds several later steps: the work is done once, the lineage is
    cut, and a lost executor re-reads files instead of recomputing the whole plan. The
    files stay unless a :func:`passing_tables` block is open.
    """
    return store_result(df.sparkSession, lambda: df, name)


def store_result(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Like :func:`store` for the table that ``build`` returns, less what it stored on the way."""
    path, made = scratch_path(spark, name), _PASSING.get()
    if made is not None:
        made.append(path)
    with passing_tables(spark):
        df = build()
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`store` writes inside the block when it ends, also after an error.

    Results that read such tables must be written or collected inside the block.
    """
    made: list[str] = []
    outer = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(outer)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows and its text columns few enough bytes."""
    text = [F.coalesce(F.octet_length(df[f.name]), F.lit(0)) for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    size = sum(text, F.lit(0)).cast("long")
    rows, text_bytes = df.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= max_rows and text_bytes <= BROADCAST_MAX_TEXT_BYTES


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small (see :func:`fits_broadcast`).

    Beyond the bound the frame is returned unmarked, so the join falls back to a shuffle
    join (and AQE may still pick a broadcast at run time if the side turns out small).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Steps that run Python inside tasks (the spreadsheet decoder) pickle functions by
    reference, so the workers must be able to import the package. It is zipped once per
    application into the shared work folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{scratch_path(spark, 'pyfiles')}/duebook.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
