"""The daily reconciliation job and its stages: bronze, silver, warehouse tables, gold, snapshot.

Every stage writes whole datasets and replaces what was there, so a rerun with the same inputs
and run time leaves the same files and tables, and a run that finds no breaks leaves an empty
gold table rather than yesterday's rows. Later stages read what earlier stages wrote, so the raw
text is parsed once, and a lost executor costs at most the stage it was running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyline.operators import rules
from tallyline.operators.normalize import (
    ledger_errors,
    normalize_ledger,
    normalize_settlements,
    settlement_errors,
)
from tallyline.operators.pairing import merged_pairs, pair_feeds
from tallyline.schemas import GATEWAY_SETTLEMENTS, INTERNAL_ORDERS, RAW_LEDGER, RAW_SETTLEMENT, SNAPSHOT_ORDER
from tallyline.sources.files import (
    load_fixed,
    read_ledger_csv,
    read_parquet_folder,
    read_sent_files,
    read_sent_ledger,
    read_sent_settlements,
    read_settlement_csv,
    replace_table,
    write_feed_csv,
    write_parquet,
)

LEDGER_TABLE = "internal_orders"
SETTLEMENT_TABLE = "gateway_settlements"
BREAK_TABLE = "daily_reconciliation_breaks"
SNAPSHOT_ROWS = 1000


@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its layers, all under one root folder."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_ledger(self) -> str:
        return self.path("bronze", "ledger_feed")

    @property
    def bronze_settlements(self) -> str:
        return self.path("bronze", "settlement_feed")

    @property
    def silver_ledger(self) -> str:
        return self.path("silver", "ledger")

    @property
    def silver_settlements(self) -> str:
        return self.path("silver", "settlements")

    @property
    def snapshot(self) -> str:
        return self.path("snapshot", "breaks")

    @property
    def broken_pairs(self) -> str:
        return self.path("gold", "pairs")

    def table(self, name: str) -> str:
        return self.path("warehouse", name)


def land_bronze(ledger_raw: DataFrame, settlements_raw: DataFrame, layout: Layout) -> None:
    """Land both raw feeds unchanged as compressed CSV, replacing the previous load."""
    write_feed_csv(ledger_raw, layout.bronze_ledger, compression="gzip")
    write_feed_csv(settlements_raw, layout.bronze_settlements, compression="gzip")


def read_bronze(spark: SparkSession, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """The landed raw feeds, as text."""
    return (
        read_ledger_csv(spark, layout.bronze_ledger, multi_line=True),
        read_settlement_csv(spark, layout.bronze_settlements, multi_line=True),
    )


def write_silver(
    ledger_raw: DataFrame, settlements_raw: DataFrame, layout: Layout, strict: bool = False
) -> None:
    """Normalize both feeds and overwrite the silver Parquet datasets."""
    write_parquet(normalize_ledger(ledger_raw, strict=strict), layout.silver_ledger)
    write_parquet(normalize_settlements(settlements_raw, strict=strict), layout.silver_settlements)


def read_silver(spark: SparkSession, layout: Layout) -> tuple[DataFrame, DataFrame]:
    return (
        spark.read.parquet(layout.silver_ledger),
        spark.read.parquet(layout.silver_settlements),
    )


def broken_pairs(ledger: DataFrame, settlements: DataFrame, layout: Layout) -> DataFrame:
    """The pairs that are a break under either rule, stored, so that gold and the snapshot share one pairing."""
    pairs = pair_feeds(ledger, settlements).where(rules.key_rule_filter() | rules.amount_rule_filter())
    write_parquet(pairs, layout.broken_pairs)
    return pairs.sparkSession.read.schema(pairs.schema).parquet(layout.broken_pairs)


def snapshot_of(ledger: DataFrame, settlements: DataFrame, n: int = SNAPSHOT_ROWS) -> DataFrame:
    """The snapshot of two feeds: :func:`snapshot_of_pairs`."""
    return snapshot_of_pairs(pair_feeds(ledger, settlements), n)


def snapshot_of_pairs(pairs: DataFrame, n: int = SNAPSHOT_ROWS) -> DataFrame:
    """The first ``n`` amount-rule breaks in a total order, NULLs last, without their label.

    Sorting with a limit is planned as a per-partition top-``n`` and one merge of at most ``n``
    rows per partition, so the cap never gathers all breaks in one task.
    """
    from pyspark.sql import functions as F

    breaks = rules.amount_rule_breaks(merged_pairs(pairs))
    return (
        breaks.drop("discrepancy_reason")
        .orderBy(*[F.asc_nulls_last(c) for c in SNAPSHOT_ORDER])
        .limit(n)
    )


def write_snapshot(
    ledger: DataFrame, settlements: DataFrame, layout: Layout, n: int = SNAPSHOT_ROWS
) -> None:
    write_parquet(snapshot_of(ledger, settlements, n), layout.snapshot)


def load_ledger_table(spark: SparkSession, layout: Layout, database: str | None = None) -> DataFrame:
    """Replace the fixed-schema ledger table from silver and return it."""
    name = _qualified(database, LEDGER_TABLE)
    rows = load_fixed(spark, layout.silver_ledger, INTERNAL_ORDERS)
    replace_table(rows, name, layout.table(LEDGER_TABLE))
    return spark.table(name)


def load_settlement_table(
    spark: SparkSession, layout: Layout, database: str | None = None
) -> DataFrame:
    """Replace the fixed-schema settlement table from silver and return it."""
    name = _qualified(database, SETTLEMENT_TABLE)
    rows = load_fixed(spark, layout.silver_settlements, GATEWAY_SETTLEMENTS)
    replace_table(rows, name, layout.table(SETTLEMENT_TABLE))
    return spark.table(name)


def load_warehouse_tables(
    spark: SparkSession, layout: Layout, database: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Replace both fixed-schema tables from silver and return them."""
    return (
        load_ledger_table(spark, layout, database),
        load_settlement_table(spark, layout, database),
    )


def replace_gold(
    ledger: DataFrame,
    settlements: DataFrame,
    layout: Layout,
    as_of,
    database: str | None = None,
    table: str = BREAK_TABLE,
    carry: tuple[str, ...] = (),
) -> str:
    """Build the key-rule break table and replace the gold table with it; return its name.

    ``carry`` names columns of either feed that break rows keep.
    """
    return replace_gold_by_pairs(pair_feeds(ledger, settlements), layout, as_of, database, table, carry)


def replace_gold_by_pairs(
    pairs: DataFrame,
    layout: Layout,
    as_of,
    database: str | None = None,
    table: str = BREAK_TABLE,
    carry: tuple[str, ...] = (),
) -> str:
    """The same from feeds that are paired already."""
    name = _qualified(database, table)
    breaks = rules.key_rule_breaks(pairs, as_of=as_of, carry=carry)
    replace_table(breaks, name, layout.table(table))
    return name


def run_nightly(
    spark: SparkSession,
    ledger_raw: DataFrame,
    settlements_raw: DataFrame,
    layout: Layout,
    as_of,
    database: str | None = None,
) -> DataFrame:
    """The whole daily job: bronze, silver, warehouse tables, gold and snapshot.

    Each layer is read back from storage by the next one. Returns the gold break table.
    """
    land_bronze(ledger_raw, settlements_raw, layout)
    write_silver(*read_bronze(spark, layout), layout)
    pairs = broken_pairs(*load_warehouse_tables(spark, layout, database), layout)
    write_parquet(snapshot_of_pairs(pairs), layout.snapshot)
    return spark.table(replace_gold_by_pairs(pairs, layout, as_of, database))


def run_nightly_from_files(
    spark: SparkSession,
    ledger_path: str,
    settlement_path: str,
    batches: DataFrame,
    layout: Layout,
    as_of,
    database: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """The daily job over feed files as they were sent, with the manifest ``batches`` of them.

    With ``line_breaks=False``, for files without line breaks inside values, each file is read by many tasks.
    """
    ledger = read_sent_ledger(spark, ledger_path, batches, line_breaks)
    settlements = read_sent_settlements(spark, settlement_path, batches, line_breaks)
    return run_nightly(spark, ledger, settlements, layout, as_of, database)


SENT_LEDGER = T.StructType(RAW_LEDGER.fields[:4])
SENT_SETTLEMENT = T.StructType(RAW_SETTLEMENT.fields[:5])


def reconcile_files(
    spark: SparkSession,
    ledger_path: str,
    settlement_path: str,
    layout: Layout,
    as_of,
    table: str = BREAK_TABLE,
    line_breaks: bool = True,
) -> DataFrame:
    """Reconcile the feed files of two folders and trace every break to the files that carried its rows.

    Ledger files have order_id, user_id, amount and timestamp_utc, settlement files settlement_id, order_id,
    settled_amount, fee and timestamp_est, both with a header. Writes silver, the break snapshot and the gold table, each
    in place of the last run's, and returns gold with ledger_file and settlement_file; a break that has no row on
    one side has no file there.
    """
    ledger = read_sent_files(spark, ledger_path, SENT_LEDGER, "ledger_file", line_breaks)
    settlements = read_sent_files(spark, settlement_path, SENT_SETTLEMENT, "settlement_file", line_breaks)
    write_silver(ledger, settlements, layout)
    pairs = broken_pairs(*read_silver(spark, layout), layout)
    write_parquet(snapshot_of_pairs(pairs), layout.snapshot)
    return spark.table(replace_gold_by_pairs(pairs, layout, as_of, table=table, carry=("ledger_file", "settlement_file")))


def validate_and_load_ledger(raw: DataFrame, quarantine_path: str, silver_path: str) -> None:
    """Write unparseable ledger rows, with their reasons, to quarantine; load the rest strictly.

    The remaining rows are normalized in strict mode, so anything the checks missed fails the
    load instead of turning into a silent NULL.
    """
    checked = ledger_errors(raw)
    write_parquet(checked.filter("error IS NOT NULL"), quarantine_path)
    good = checked.filter("error IS NULL").drop("error")
    write_parquet(normalize_ledger(good, strict=True), silver_path)


def validate_and_load_settlements(raw: DataFrame, quarantine_path: str, silver_path: str) -> None:
    """The same split for the settlement feed."""
    checked = settlement_errors(raw)
    write_parquet(checked.filter("error IS NOT NULL"), quarantine_path)
    good = checked.filter("error IS NULL").drop("error")
    write_parquet(normalize_settlements(good, strict=True), silver_path)


def _qualified(database: str | None, name: str) -> str:
    return f"{database}.{name}" if database else name


def read_snapshot(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_parquet_folder(spark, layout.snapshot)
