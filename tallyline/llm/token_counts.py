"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so a batch of inserted, deleted and revised documents changes them by the sum of its
new counts less the sum of its old ones; what did not change cancels out. A ledger folder holds
``deltas``, ``totals`` and ``commits``. Each commit adds its changes to the totals of the one before, so
neither reading nor committing ever goes through old changes again. A batch counts from the moment its
commit is written. If it runs again, its earlier changes are taken back, so it never counts twice. One
batch is committed at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyline.llm.bpe import encode

KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "number long, batch string, attempt string"


def token_counts(documents: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) of a table with doc_id, text, source and lang.

    ``tokenizer`` is the path of a byte-level BPE file, ``version`` the name its counts go under.
    Null sources and languages have totals of their own; null texts count as documents without tokens.
    """
    # the encoder hands on the column doc_id, whatever its type
    keyed = documents.select("source", "lang", "text")
    counted = encode(keyed.withColumn("doc_id", F.struct("source", "lang")), tokenizer)
    return (
        counted.groupBy(F.col("doc_id.source").alias("source"), F.col("doc_id.lang").alias("lang"))
        .agg(F.count("*").alias("documents"), F.sum(F.size("ids")).cast("long").alias("tokens"))
        .withColumn("tokenizer", F.lit(version))
        .select(*KEYS, "documents", "tokens")
    )


def signed_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """What counts of ``added`` and ``removed`` rows change in the totals.

    A revised document is in both: its old counts are removed and its new ones added.
    """
    parts = [] if added is None else [added]
    if removed is not None:
        parts.append(removed.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")}))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (
        both.groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 or tokens <> 0")
    )


def _commits(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per commit: its number, its batch, and the attempt that its changes and totals are stored under."""
    try:
        return spark.read.schema(_COMMITS).parquet(f"{ledger}/commits")
    except AnalysisException as err:
        if not (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise
        return spark.createDataFrame([], _COMMITS)


def _latest(commits: DataFrame):
    return commits.orderBy(F.desc("number")).first()


def commit_batch(changes: DataFrame, ledger: str, batch: str) -> None:
    """Add a batch of signed changes to the totals; the same batch again replaces its earlier changes."""
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    commits = _commits(spark, ledger)
    before, same = _latest(commits), _latest(commits.where(F.col("batch") == batch))
    changes.select(*KEYS, "documents", "tokens").write.parquet(f"{ledger}/deltas/{attempt}")
    stored = lambda part: spark.read.schema(_TOTALS).parquet(f"{ledger}/{part}")
    added = stored(f"deltas/{attempt}")
    if before:
        added = added.unionByName(stored(f"totals/{before.attempt}"))
    totals = signed_changes(added, stored(f"deltas/{same.attempt}") if same else None)
    totals.write.parquet(f"{ledger}/totals/{attempt}")
    commit = spark.createDataFrame([(before.number + 1 if before else 0, batch, attempt)], _COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{ledger}/commits")


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Current totals of the ledger, without groups whose documents are all gone."""
    last = _latest(_commits(spark, ledger))
    if last is None:
        return spark.createDataFrame([], _TOTALS)
    return spark.read.schema(_TOTALS).parquet(f"{ledger}/totals/{last.attempt}")
