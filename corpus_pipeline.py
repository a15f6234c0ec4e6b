"""From raw documents to a training mix, in five stages.

Each stage takes the documents that its predecessor kept, as written to and
reread from Parquet.  ``run`` applies them all to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import lines, mixing, near, phrases, quality
from tidewater.llm.staging import free_name, stage
from tidewater.sources.tables import load


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with an id that also tells different texts apart, so that a
    decision on one text never touches another with the same id or none.  It
    sorts as the id does, and documents without one come last."""
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    return docs.withColumn("doc_id", key)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key (see :func:`_keyed`) isn't among the rejected ones."""
    name = free_name(docs, "_id")
    rejected = rejected.select(F.col("doc_id").alias(name)).distinct()
    kept = _keyed(docs).join(rejected, F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")
    return kept.withColumn("doc_id", F.col("doc_id.id"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, quality.rate_documents(_keyed(docs)).where(~F.col("kept")))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines, and documents of which no word remains."""
    short = lines.drop_repeated_lines(docs).where(F.col("text").rlike(mixing.WORD))
    if "n_chars" in docs.columns:
        short = short.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return short.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.
    Rows equal in id and text are one document."""
    groups = near.near_duplicates(_keyed(docs))
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id"))).dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    found = phrases.find_passages(phrases.build_index(_keyed(docs)), load(spark, folder, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; a row
    for each copy."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns, "copy")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from all documents."""
    docs = load(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "_"))
    return docs
