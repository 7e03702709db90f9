"""Feed files and tables: CSV in and out, Parquet folders, and named catalog tables.

Readers declare their schema, so no pass is spent inferring types and no id such as ``007`` is
turned into a number. Writers replace what was there, so a rerun never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tallyline.schemas import RAW_LEDGER, RAW_SETTLEMENT

# CSV options that keep text exactly as sent: quotes inside values are doubled, nothing is
# trimmed on write or read, empty fields read as NULL, and a header must match the declared
# schema by name and position.
_CSV_READ = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}
_CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def read_feed_csv(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header against a declared schema.

    A file whose header names or order differ from the schema fails the read instead of
    silently binding columns by position. ``multi_line`` allows quoted line breaks inside
    values at the cost of reading each file in one task; feeds without them stay splittable.
    """
    reader = spark.read.options(**_CSV_READ).schema(schema)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_ledger_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Ledger feed CSV: every value as text, ``batch_id`` as bigint."""
    return read_feed_csv(spark, path, RAW_LEDGER, multi_line)


def read_settlement_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Settlement feed CSV: every value as text, ``batch_id`` as bigint; blank ids read as NULL."""
    return read_feed_csv(spark, path, RAW_SETTLEMENT, multi_line)


def read_sent_files(
    spark: SparkSession, path: str, schema: T.StructType, file_column: str, line_breaks: bool = True
) -> DataFrame:
    """All feed files in a folder, with the name of each row's file in ``file_column``.

    A file may also be a folder of parts, as Spark writes them; its rows then carry the folder's name. Without
    ``line_breaks`` inside values, large files are read in splits.
    """
    reader = spark.read.options(**_CSV_READ, recursiveFileLookup="true", multiLine=line_breaks).schema(schema)
    steps = F.split("_metadata.file_path", "/")
    name = F.element_at(steps, -1)
    name = F.when(name.startswith("part-"), F.element_at(steps, -2)).otherwise(name)
    # paths are given as in urls, but with a plus sign for itself
    name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return reader.csv(path).select("*", name.alias(file_column))


def _read_sent(
    spark: SparkSession, path: str, batches: DataFrame, schema: T.StructType, known: list[str], line_breaks: bool
) -> DataFrame:
    """Feed files without the columns ``known``, which the manifest gives for each file name."""
    sent = T.StructType([f for f in schema.fields if f.name not in known])
    rows = read_sent_files(spark, path, sent, "file_name", line_breaks)
    files = batches.select("file_name", *known).dropDuplicates(["file_name"])
    return conform(rows.join(files, "file_name", "left"), schema)


def read_sent_ledger(spark: SparkSession, path: str, batches: DataFrame, line_breaks: bool = True) -> DataFrame:
    """Ledger files as the order system sends them: order_id, user_id, amount, timestamp_utc.

    ``batches`` is the manifest of landed files (file_name, batch_id); rows of a file it does not
    list have no batch.
    """
    return _read_sent(spark, path, batches, RAW_LEDGER, ["batch_id"], line_breaks)


def read_sent_settlements(spark: SparkSession, path: str, batches: DataFrame, line_breaks: bool = True) -> DataFrame:
    """Settlement files as gateways send them: settlement_id, order_id, settled_amount, fee,
    timestamp_est. The manifest ``batches`` gives the gateway and batch of each file.
    """
    return _read_sent(spark, path, batches, RAW_SETTLEMENT, ["gateway", "batch_id"], line_breaks)


def write_feed_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a feed as CSV with a header, replacing earlier output at ``path``.

    Leading and trailing white space is kept (Spark trims it by default when writing); quotes,
    commas and line breaks are quoted.
    """
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path, compression=compression)


def all_text(schema: T.StructType) -> T.StructType:
    """The same columns, all typed as text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet dataset, replacing whatever ``path`` held."""
    df.write.mode("overwrite").parquet(path)


def read_parquet_folder(spark: SparkSession, path: str) -> DataFrame:
    """All ``*.parquet`` part files of a folder as one table; other files are ignored."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Take each schema field by name and cast it; a field the input lacks becomes NULL.

    Any other input column is dropped.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def load_fixed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged Parquet into a fixed schema by field name."""
    return conform(spark.read.parquet(path), schema)


def replace_table(df: DataFrame, name: str, path: str) -> None:
    """Create or replace the catalog table ``name`` from ``df``, its files kept at ``path``.

    The table is replaced whole: a rerun never appends, and an empty result leaves an empty
    table rather than the previous rows.
    """
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Column names in lower case; values are unchanged."""
    return df.toDF(*[c.lower() for c in df.columns])


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a named table, with lower-case column names."""
    return lower_case_columns(spark.table(name))


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when ``name`` resolves in the catalog."""
    try:
        spark.table(name).schema
        return True
    except AnalysisException:
        return False


# Error conditions that mean "the table or folder is not there", as opposed to a failure while
# reading something that is there.
_NOT_FOUND = ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND", "PATH_NOT_FOUND")


def _not_found(err: AnalysisException) -> bool:
    condition = err.getCondition() or ""
    return condition.startswith(_NOT_FOUND)


def read_breaks_with_fallback(
    spark: SparkSession, gold_table: str, snapshot_path: str
) -> tuple[DataFrame, str]:
    """Breaks from the gold table, else from the snapshot, else none; and which one answered.

    Gold rows come back as stored, with lower-case column names and source ``gold``. When gold
    cannot be resolved, the snapshot's rows come back labelled by the amount rule (``Other`` for a
    row that does not break) with source ``snapshot``; the snapshot is a capped sample. With
    neither, the result is empty with source ``none``. Any other error is raised.
    """
    from tallyline.operators.rules import label_snapshot
    from tallyline.schemas import MERGED_PAIRS

    try:
        gold = scan_table(spark, gold_table)
        gold.schema
        return gold.withColumn("source", F.lit("gold")), "gold"
    except AnalysisException as err:
        if not _not_found(err):
            raise
    try:
        snap = read_parquet_folder(spark, snapshot_path)
        snap.schema
        return label_snapshot(snap).withColumn("source", F.lit("snapshot")), "snapshot"
    except AnalysisException as err:
        if not _not_found(err):
            raise
    empty = spark.createDataFrame([], MERGED_PAIRS)
    return label_snapshot(empty).withColumn("source", F.lit("none")), "none"
