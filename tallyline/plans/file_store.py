"""Silver rows kept by landed file, so that files load in order, once, and can be loaded again.

A store is one folder. ``rows`` holds the files' rows, ``log`` one line for each time that a file was loaded. A file
counts from its line on, with the rows of its latest one. A run that stops half-way therefore leaves nothing behind, and
the next one goes on at the first file not done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tallyline.schemas import ddl

_LOG = "batch_id long, business_date date, landed_at timestamp, attempt string, done_at timestamp"
FILES_AT_ONCE = 32


def files_done(spark: SparkSession, store: str) -> DataFrame:
    """The loaded files: batch_id, business_date, landed_at, and the attempt whose rows count."""
    log = spark.read.schema(_LOG)
    try:
        log = log.parquet(f"{store}/log")
    except AnalysisException as err:
        if not (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise
        log = spark.createDataFrame([], _LOG)
    last = F.max_by(F.struct("business_date", "landed_at", "attempt"), F.struct("done_at", "attempt")).alias("last")
    return log.groupBy("batch_id").agg(last).select("batch_id", "last.*")


def load_files(
    rows: DataFrame,
    manifest: DataFrame,
    store: str,
    most: int | None = None,
    redo: tuple[int, ...] = (),
    at_once: int = FILES_AT_ONCE,
) -> list[int]:
    """Load the files of ``manifest`` that are not done, in landing order, then by id; return their ids.

    ``rows`` are normalized rows with their ``batch_id``. Files in ``redo`` are loaded again, which replaces their rows.
    ``most`` ends the run early. ``at_once`` files are read in one pass and recorded together. Only the list of files
    reaches the driver.
    """
    spark = manifest.sparkSession
    done = {r.batch_id for r in files_done(spark, store).select("batch_id").collect()}
    files = [r.batch_id for r in manifest.select("batch_id", "landed_at").orderBy("landed_at", "batch_id").collect()]
    todo = [i for i in files if i not in done or i in redo][:most]
    for at in range(0, len(todo), at_once):
        part, attempt = F.col("batch_id").isin(todo[at : at + at_once]), uuid.uuid4().hex
        even = rows.where(part).hint("rebalance", "batch_id")
        even.write.partitionBy("batch_id").parquet(f"{store}/rows/attempt={attempt}")
        line = manifest.where(part).select(
            "batch_id", "business_date", "landed_at", F.lit(attempt).alias("attempt"), F.current_timestamp().alias("done_at")
        )
        line.coalesce(1).write.mode("append").parquet(f"{store}/log")
    return todo


def read_files(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The rows of all loaded files, with the business_date and landed_at of their file; ``schema`` is that of the rows."""
    done = files_done(spark, store)
    if done.isEmpty():
        return spark.createDataFrame([], f"{ddl(schema)}, business_date date, landed_at timestamp")
    stored = spark.read.schema(f"{ddl(schema)}, attempt string").parquet(f"{store}/rows")
    return stored.join(done, ["batch_id", "attempt"]).select(*schema.names, "business_date", "landed_at")
