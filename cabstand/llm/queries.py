"""Queries that run the corpus operators on a data folder with production settings.

The folder contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.chunks import get_tokenizer_path
from cabstand.llm.cotraining import cotrain
from cabstand.llm.decontamination import find_leaks
from cabstand.llm.line_dedup import deduplicate_lines
from cabstand.llm.main_text import extract_main_text
from cabstand.llm.mixing import cyclic_weights, plan_mix
from cabstand.llm.quality_rules import evaluate_quality
from cabstand.llm.simhash import find_near_duplicate_clusters
from cabstand.llm.token_counts import count_tokens
from cabstand.llm.token_ids import Vocabulary
from cabstand.llm.training_order import write_training_set
from cabstand.operators.materialize import new_work_folder
from cabstand.sources.tables import read_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (3, 1, 2)


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its cluster."""
    clusters = find_near_duplicate_clusters(read_table(spark, folder, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    path = get_tokenizer_path(COUNTING_TOKENIZER, tokenizers)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(read_table(spark, folder, "documents"), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality as a probability using co-trained content and metadata classifiers."""
    _, scores = cotrain(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return scores


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and highest match score."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("leaks.score"), F.lit(0.0)).alias("score"),
        F.col("leaks.item_id").alias("item_ids"),
        F.col("leaks.start").alias("span_starts"),
        F.col("leaks.stop").alias("span_stops"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove document lines that are near duplicates of an earlier line in the corpus."""
    deduplicated = deduplicate_lines(read_table(spark, folder, "documents"))
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def training_sequences(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary shards and return the slot index."""
    output = output or new_work_folder(spark, "training-set")
    vocabulary = Vocabulary.read(get_tokenizer_path(TRAINING_VOCABULARY, tokenizers))
    return write_training_set(
        read_table(spark, folder, "documents"), output, vocabulary
    )
