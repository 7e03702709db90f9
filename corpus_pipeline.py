"""From raw documents to token ids: five stages, each on what the one before it kept.

``run(spark, folder)`` reads the table ``documents`` of a data folder and applies all stages. Each
stage's result is written to the cluster's shared folder and read again, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.decontamination import find_leaks
from tallyline.llm.near_duplicates import near_duplicates
from tallyline.llm.quality_rules import quality_rules
from tallyline.llm.queries import coded_texts, tokenizer_file
from tallyline.llm.repeated_passages import remove_repeated_passages
from tallyline.llm.stored import stored


def _carried(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one id, so that a verdict needs no join to reach them."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select(F.struct(*map(F.col, others)).alias("doc_id"), "text")


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    every = docs.select(F.struct("*").alias("doc_id"), "text")
    return quality_rules(every).where("kept").select("doc_id.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, row) for a table read from files: each stored row under a number of its own.

    The number comes from the row's file and its place there, so it is the same in every read.
    """
    files = sorted(r.file for r in docs.select(F.col("_metadata.file_path").alias("file")).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "file_number long, file string")
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("place"),
    )
    number = F.shiftleft("file_number", 40) + F.col("place")
    return rows.join(F.broadcast(numbers), "file").select(number.alias("doc_id"), "row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, whether its rows have ids of their own, share one or have none."""
    rows = _numbered(docs)
    copies = near_duplicates(rows.select("doc_id", "row.text")).where("not kept").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that stand elsewhere too; documents of which nothing is left go."""
    cut = remove_repeated_passages(_carried(docs))
    whole = F.col("kept").cast("string")
    # a cut inside a character leaves bytes that are none; they go, with any replacement characters
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit("")))
    left = cut.where("n_removed = 0 or n_removed < n_bytes")
    return left.select("doc_id.*", text.alias("text")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold benchmark items."""
    every = docs.select(F.struct("*").alias("doc_id"), "text")
    leaks = find_leaks(every, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.where("not contaminated").select("doc_id.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its token ids, their number, and checksums of the ids and of the text decoded from them."""
    coded = coded_texts(_carried(docs), tokenizer_file())
    return coded.select("doc_id.*", *coded.columns[1:])


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_contaminated),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
