"""Queries that run each corpus operator with default settings on a full table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from nightmart.llm.chat import rotate_perspectives, add_token_masks
from nightmart.llm.decontamination import flag_contamination
from nightmart.llm.extraction import extract_main_text, fit_extractor
from nightmart.llm.jaccard import find_near_duplicate_groups
from nightmart.llm.languages import fit_language_model, identify_languages
from nightmart.llm.licenses import scan_licenses
from nightmart.llm.mixing import assign_cyclic_weights, plan_mix
from nightmart.llm.quality import evaluate_documents
from nightmart.llm.sharding import assign_shards, document_size_bytes
from nightmart.llm.tables import read_table, select_key_and_text
from nightmart.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or quotes, with word offsets for the mentions."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(places) AS BIGINT) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, using round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similar documents."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_extractor(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark_items)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    return assign_shards(
        select_key_and_text(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        document_size_bytes(col("text")).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying metrics."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text, tokens and loss masks for each conversation from each participant's view."""
    return add_token_masks(
        rotate_perspectives(read_table(spark, data_dir, "conversations"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, by a matching rule or inferred from the rules."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
