"""The corpus operators over whole tables of a data folder, with the settings used in production.

Each function takes a session and the folder that holds the tables ``documents`` (doc_id, text, lang,
source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import token_counts
from tallyline.llm.bpe import round_trip
from tallyline.llm.decontamination import find_leaks
from tallyline.llm.near_duplicates import near_duplicates
from tallyline.llm.quality_classifier import score_quality, train_quality
from tallyline.llm.quality_rules import quality_rules
from tallyline.llm.repeated_lines import drop_repeated_lines
from tallyline.llm.repeated_passages import remove_repeated_passages
from tallyline.llm.sharding import shard_rows
from tallyline.llm.stored import stored
from tallyline.llm.token_alignment import align_tokens, link_counts, score_links
from tallyline.llm.url_filter import filter_urls
from tallyline.llm.wrappers import extract_text
from tallyline.session import new_work_dir

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The sentence-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    return extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl or keep, by their urls."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the ids is held out of training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = train_quality(documents.where(~held_out), labels.where(~held_out))
    scored = score_quality(documents, weights)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return shard_rows(_table(spark, folder, "documents"), SHARDS)


def coded_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: text (decoded from its ids), ids, their number, and checksums of ids and text."""
    return round_trip(documents, tokenizer).select(
        "doc_id",
        "text",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return coded_texts(_table(spark, folder, "documents"), tokenizer_file()).drop("text", "ids")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What passages of 200 bytes that stand elsewhere too take from each document."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    leaks = find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def token_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals by source, language and tokenizer, from a ledger that takes in all documents.

    The documents are committed, taken out again and put back, and the last batch runs twice, as it does after a failure.
    """
    ledger, tokenizer = new_work_dir(spark, "token-ledger"), tokenizer_file()
    version = os.path.basename(tokenizer).partition(".")[0]
    counted = stored(token_counts.token_counts(_table(spark, folder, "documents"), tokenizer, version), "token-counts")
    added, removed = token_counts.signed_changes(counted), token_counts.signed_changes(None, counted)
    for batch, changes in (("load", added), ("withdrawal", removed), ("return", added), ("return", added)):
        token_counts.commit_batch(changes, ledger, batch)
    return token_counts.token_totals(spark, ledger)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it passes."""
    return quality_rules(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What lines that an earlier document has already take from each document."""
    cut = drop_repeated_lines(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    aligned = align_tokens(_table(spark, folder, "documents"), tokenizer_file(), piece_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    linked = stored(aligned.select("doc_id", "n_a", "n_b", digest, "links"), "token-links")
    scored = score_links(linked, link_counts(linked))
    # each group ends with one link
    n_groups = F.col("n_links").alias("n_groups")
    return scored.select("doc_id", "n_a", "n_b", n_groups, "n_links", "n_best", "count_sum", "groups_sha256")
