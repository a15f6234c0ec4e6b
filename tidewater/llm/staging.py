"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewater.session import run_dir


def stage(df: DataFrame, name: str, compression: str = "zstd", row_group_mb: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it
    back: it is computed once, its lineage ends, and a lost executor costs no
    recomputation.  For rows of a megabyte or more, ``row_group_mb`` keeps the
    row groups small; by default Parquet gathers at least 100 rows in memory."""
    path = run_dir(df.sparkSession, name)
    writer = df.write.option("compression", compression)
    if row_group_mb:
        writer = writer.option("parquet.block.size", row_group_mb << 20).option("parquet.page.size.row.check.min", 1)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_with(df: DataFrame, **new: str) -> T.StructType:
    """The schema of ``df`` and further columns of the given types."""
    return T.StructType([*df.schema.fields, *(T.StructField(n, T.DataType.fromDDL(t)) for n, t in new.items())])
