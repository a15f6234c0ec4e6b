"""Corpus jobs: each applies an operator to a raw table and returns one row per
document or page.  ``folder`` holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import alignment, archive, language, lattice, lines, mixing, near, page_text, phrases, quality, tokens, urls, variants
from tidewater.session import run_dir
from tidewater.sources.tables import load

URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(load(spark, folder, "pages").select("page_id", "url", "html"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    mixed = mixing.mix_sources(load(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines before and after removal of repeated lines."""
    kept = lines.drop_repeated_lines(load(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages that every document holds."""
    index = phrases.build_index(load(spark, folder, "documents"))
    found = phrases.find_passages(index, load(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The number of tokens of every document, by default for
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(load(spark, folder, "documents").select("doc_id", "text"), tokenizer)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and describe the records read back."""
    place = run_dir(spark, "page_archive")
    archive.write_archive(load(spark, folder, "pages"), place)
    return archive.describe_records(archive.read_archive(spark, place))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    return urls.judge_urls(load(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and verdict for every document."""
    return quality.rate_documents(load(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near.near_duplicates(load(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log chance of every document by a language model of the corpus."""
    return language.score_documents(load(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str, byte_level: str | None = None, sentence_piece: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names."""
    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sentence_piece = sentence_piece or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_tokens(load(spark, folder, "documents"), byte_level, sentence_piece)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of the corpus, after one character was
    taken from about every 31st distinct word of a document."""
    return variants.group_variants(variants.count_words(load(spark, folder, "documents"), slip=31))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return lattice.near_vectors(load(spark, folder, "embeddings"))
