"""The text operators as jobs over a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroframe.llm import contamination, html, language, mixing, ngrams, passages, quality, resampling, substrings, tokens, toxicity, vectors
from petroframe.llm.tables import table

#: Tokenizer in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word 5-grams overlap by three quarters."""
    return ngrams.similar_documents(table(spark, data_dir, "documents"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_documents(table(spark, data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.mixed_words(table(spark, data_dir, "documents"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in every document."""
    return contamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def vector_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token shards of all documents, written and read back as one row per document."""
    return tokens.token_index(tokens.write_tokens(table(spark, data_dir, "documents"), tokenizer_file()))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_pages(table(spark, data_dir, "pages"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that repeat earlier ones."""
    return passages.delete_repeats(table(spark, data_dir, "documents"))


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without text that earlier documents have, as a checksum of its words."""
    left = substrings.delete_repeated_text(table(spark, data_dir, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def resampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like the benchmark's texts, and a tenth of them drawn by it."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
