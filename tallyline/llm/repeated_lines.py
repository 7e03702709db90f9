"""Removal of lines that an earlier document already has, with an index that grows by batches.

The index is a set of runs: tables of line hashes, sorted and bucketed by hash. A new batch of documents is
compared with the runs by merge anti joins, bucket by bucket, so the runs are read in order and never
shuffled again. What no run holds becomes a run of its own at level 0. As soon as a level has FANOUT runs, they are
merged into one run of the next level; a line is thus rewritten only as often as there are levels.

A line belongs to the first batch that has it, and within a batch to the smallest doc_id. All steps are
DataFrame operations.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyline.llm.stored import stored
from tallyline.session import new_work_dir

LEAST_CHARACTERS = 10  # shorter lines are never dropped
FANOUT = 3  # runs of one level that are merged into the next
BATCHES = 4

HASH = ["hash_a", "hash_b"]  # 128 bits, so that different lines don't meet
_WHITE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COMMITS = "batch string, run string, level int, merged array<string>, dropped string"


@dataclass(frozen=True)
class LineIndex:
    """Where an index is kept, and into how many buckets its runs are cut; both stay as they are for good."""

    spark: SparkSession
    folder: str
    buckets: int

    def commits(self) -> list:
        """One row for each batch or merge that ended."""
        try:
            return self.spark.read.schema(_COMMITS).parquet(f"{self.folder}/commits").collect()
        except AnalysisException as err:
            if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
                return []
            raise

    def commit(self, batch: str | None, run: str, level: int, merged: list[str], dropped: str | None) -> None:
        """Make a run count from now on, in place of those it was merged from."""
        row = self.spark.range(1).select(
            F.lit(batch).cast("string").alias("batch"),
            F.lit(run).alias("run"),
            F.lit(level).alias("level"),
            F.array(*map(F.lit, merged)).cast("array<string>").alias("merged"),
            F.lit(dropped).cast("string").alias("dropped"),
        )
        row.write.mode("append").parquet(f"{self.folder}/commits")

    def runs(self) -> dict[str, int]:
        """Level of every run that counts."""
        commits = self.commits()
        old = {run for c in commits for run in c.merged}
        return {c.run: c.level for c in commits if c.run not in old}

    def read(self, run: str) -> DataFrame:
        """A run, known to the catalog of this session as a bucketed table."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run} (hash_a BIGINT, hash_b BIGINT) USING parquet "
            f"CLUSTERED BY (hash_a, hash_b) SORTED BY (hash_a, hash_b) INTO {self.buckets} BUCKETS "
            f"LOCATION '{self.folder}/{run}'"
        )
        return self.spark.table(run)

    def write(self, hashes: DataFrame) -> str:
        """Store hashes as a run, one sorted file for each bucket, and return its name."""
        run = f"line_run_{uuid.uuid4().hex}"
        dealt = hashes.select(*HASH).repartition(self.buckets, *HASH)
        sink = dealt.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", f"{self.folder}/{run}")
        sink.saveAsTable(run)
        return run


def line_index(spark: SparkSession, folder: str, buckets: int | None = None) -> LineIndex:
    """An index in ``folder``, a shared one; by default with as many buckets as the session has shuffle partitions."""
    return LineIndex(spark, folder.rstrip("/"), buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    line = F.btrim(line, F.lit(_WHITE))
    plain = F.octet_length(line) == F.char_length(line)  # only ASCII: the quick function changes nothing else
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _holder() -> Column:
    """doc_id as a value that is never null; null comes after all others."""
    return F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")


def add_lines(documents: DataFrame, index: LineIndex, batch: str) -> DataFrame:
    """Add a batch of documents (doc_id, text) to the index; return its lines to drop.

    The result has a row for each text that loses lines: holder (doc_id), body (hash of the text) and places (sorted line
    numbers from 0). A line goes if an earlier batch has it, or another document of this one with a smaller
    doc_id. A batch that is already in the index, by its name, changes nothing and gives the same
    result again.
    """
    spark = index.spark
    for done in index.commits():
        if done.batch == batch:
            return spark.read.parquet(done.dropped)
    key = line_key(F.col("line"))
    lines = (
        documents.select(_holder().alias("holder"), F.xxhash64("text").alias("body"), F.posexplode(_lines(F.col("text"))).alias("place", "line"))
        .select("holder", "body", "place", key.alias("key"))
        .where(F.char_length("key") >= LEAST_CHARACTERS)
        .select("holder", "body", "place", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"))
    )
    found = stored(lines.groupBy(*HASH).agg(F.min("holder").alias("first"), F.max("holder").alias("last")), "batch-lines")
    fresh = found
    for run in index.runs():
        fresh = fresh.join(index.read(run), HASH, "left_anti")
    run = index.write(fresh)
    new = index.read(run).withColumn("new", F.lit(True))
    shared = found.join(new, HASH, "left").where("new is null or first <> last")
    shared = stored(shared.select(*HASH, F.when(F.col("new"), F.col("first")).alias("first")), "shared-lines")
    dropped = f"{index.folder}/dropped-{uuid.uuid4().hex}"
    (
        lines.join(shared, HASH)
        .where("first is null or holder <> first")
        .groupBy("holder", "body")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .write.parquet(dropped)
    )
    index.commit(batch, run, 0, [], dropped)
    compact(index)
    return spark.read.parquet(dropped)


def compact(index: LineIndex) -> None:
    """Merge the runs of every level that has FANOUT of them."""
    level, runs = 0, index.runs()
    while level <= max(runs.values(), default=-1):
        full = sorted(run for run, at in runs.items() if at == level)
        if len(full) >= FANOUT:
            merged = index.read(full[0])
            for run in full[1:]:
                merged = merged.unionByName(index.read(run))
            index.commit(None, index.write(merged), level + 1, full, None)
            runs = index.runs()
        level += 1


def cut_lines(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """Every document without the lines listed for it: doc_id, n_lines (before), n_dropped, kept.

    A null or empty text is one empty line.
    """
    keyed = documents.select("doc_id", "text", _holder().alias("holder"), F.xxhash64("text").alias("body"))
    rows = keyed.join(dropped, ["holder", "body"], "left").withColumn("lines", _lines(F.col("text")))
    after = F.transform("places", lambda place: place + 1)
    # the lines between two dropped ones stay
    kept = F.zip_with(
        F.concat(F.array(F.lit(0)), after),
        F.concat("places", F.array(F.size("lines"))),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    text = F.when(F.col("places").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.flatten(kept), "\n"))
    return rows.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        text.alias("kept"),
    )


def drop_repeated_lines(documents: DataFrame, index: LineIndex | None = None, batches: int = BATCHES) -> DataFrame:
    """Keep each line only in the document with the smallest doc_id that has it.

    Lines are compared without white space at their ends and with A-Z in lower case; those of fewer than
    LEAST_CHARACTERS stay everywhere. All repeats inside the document that keeps a line stay too. Documents
    go through the index in ``batches`` of rising doc_id. Rows that share a doc_id, or have none, are one document
    for this; each input row still gives one row. An empty table gives an empty one; further columns are
    not read. Returns doc_id, n_lines, n_dropped and kept.
    """
    spark = documents.sparkSession
    index = index or line_index(spark, new_work_dir(spark, "line-index"))
    shares = [i / batches for i in range(1, batches)]
    bounds = documents.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    dropped = None
    for low, high in zip([None, *bounds], [*bounds, None], strict=True):
        part = documents
        if low is not None:
            part = part.where((F.col("doc_id") > low) if high is not None else (F.col("doc_id") > low) | F.col("doc_id").isNull())
        if high is not None:
            part = part.where(F.col("doc_id") <= high)
        of_part = add_lines(part, index, f"{low} to {high}")
        dropped = of_part if dropped is None else dropped.unionByName(of_part)
    return cut_lines(documents, dropped)
