"""Batch and streaming readers for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def file_relation(path: str, fmt: str = "parquet") -> str:
    """The files below ``path`` as a table name for SQL text.  A stored query
    that uses it lists the files anew on every read."""
    return f"{fmt}.`{path.replace('`', '``')}`"


def read_table(spark: SparkSession, source: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Scan a table by catalog name or by path.

    A path (anything containing ``/``) is read with ``fmt`` and, when given,
    the declared ``schema``; otherwise ``source`` is a catalog table or view.
    Filters and projections applied later are pushed into the scan.
    """
    if "/" not in source:
        return spark.table(source)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def use_utc(spark: SparkSession) -> None:
    """Run the session in UTC.  Calendar days of instants, and the timestamps
    exchanged with pandas code, follow the session time zone; the jobs define
    days and bars in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema (in a
    UTC session, see :func:`use_utc`)."""
    use_utc(spark)
    return read_table(spark, table_path(folder, name), SCHEMAS.get(name))


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Open an unbounded file source with a declared schema.

    New files dropped into ``source`` become new micro-batches; with
    ``max_files_per_trigger`` each micro-batch takes at most that many files,
    which bounds the work of one batch.  The session is switched to UTC.
    """
    use_utc(spark)
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def read_ticks(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Quotes as a stream.  Spark takes files by modification time, so quotes
    come in arrival order only if files are delivered with increasing times."""
    return read_stream(spark, source, SCHEMAS["ticks"], max_files_per_trigger=max_files_per_trigger)
