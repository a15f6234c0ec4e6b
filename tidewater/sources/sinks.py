"""Writers, typed staging tables and views.

The cleaning and panel jobs never mutate their inputs: each step is a lazy
projection or join, and a job ends in one write to its own location, which
is then read back so callers see exactly what was stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.files import Files


def write_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version below ``target`` and return it read back.

    Earlier versions stay, so their readers aren't disturbed and a failed run
    leaves the last good version in place; :func:`read_published` finds it.
    """
    spark = df.sparkSession
    return spark.read.parquet(Files(spark).write_attempt(df, target, partition_by))


def append_bucketed(df: DataFrame, name: str, by: Sequence[str], location: str,
                    buckets: int | None = None) -> DataFrame:
    """Append ``df`` to catalog table ``name``, stored at ``location`` in
    buckets by the columns ``by``; the first call creates the table.

    Tables with equal buckets are joined and grouped on these columns without
    a shuffle.  ``buckets`` (default: ``spark.sql.shuffle.partitions``) is fixed
    by the first call; choose it so that a bucket of the full table fits a task.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, *by).write.format("parquet").mode("append").bucketBy(buckets, *by).sortBy(*by)
     .option("path", location).saveAsTable(name))
    return spark.table(name)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished version that :func:`write_table` left at ``target``."""
    newest = Files(spark).complete(target)
    if newest is None:
        raise FileNotFoundError(f"no finished table below {target}")
    return spark.read.parquet(newest)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename columns by position to ``schema``'s names and cast to its types.

    This is an ``INSERT INTO t SELECT ...``: the query's columns fill the
    declared columns in order, each converted to the declared type.  A value
    the declared type cannot hold (an overflow) becomes NULL rather than
    failing the whole load.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{len(df.columns)} columns cannot fill {len(schema.fields)} declared columns")
    return df.select(*[
        F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ])


def drop_temp_table(spark: SparkSession, name: str) -> None:
    """Forget an earlier staging table of the same name, if any."""
    spark.catalog.dropTempView(name)


def temp_table(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType,
               location: str) -> DataFrame:
    """Materialise ``df`` as a typed staging table and read it back.

    Any earlier table of the same name is dropped, the rows are cast to the
    declared ``schema`` and written as a new version below ``location``, and
    the stored copy is registered as temporary view ``name``.  The
    result is a snapshot: later changes to the inputs do not reach it.
    """
    drop_temp_table(spark, name)
    stored = write_table(cast_to_schema(df, schema), location)
    stored.createOrReplaceTempView(name)
    return spark.table(name)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def create_view(spark: SparkSession, name: str, query: str, temporary: bool = True) -> DataFrame:
    """Store ``query`` as view ``name``, replacing an earlier one, and read it.

    The view keeps the query text, so it is re-resolved on every read and
    sees the current contents of the tables it names.  A persistent view can
    only name catalog tables, not temporary views.
    """
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} `{name}` AS {query}")
    return spark.table(name)
