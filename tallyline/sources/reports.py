"""Settlement reports of several payment processors, each in its own layout, as rows of one silver table.

A report is a file, or a folder of parts as Spark writes them. All reports of one layout are read together, so the number
of reports does not add to the plan; each row finds its report by the place of its file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import parse_money
from tallyline.functions.times import parse_fixed_offset_local, parse_utc_instant
from tallyline.schemas import SILVER_SETTLEMENT

_CSV = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}
STANDARD_COLUMNS = "settlement_id string, order_id string, settled_amount string, fee string, timestamp_est string"
BOREALIS_COLUMNS = "booked_utc string, merchant_reference string, commission string, paid_out string, transfer_id string"
CINDER_RECORD = (
    "settlements array<struct<id: string, order: string, amount_cents: long, fee_cents: long, settled_at: long>>"
)


def _row(settlement_id: str, order_id: str, amount: Column, fee: Column, at: Column) -> list[Column]:
    return [
        F.col(settlement_id).alias("settlement_id"),
        F.col(order_id).alias("order_id"),
        amount.alias("settled_amount"),
        fee.alias("fee"),
        at.alias("timestamp_utc"),
        F.col("_metadata.file_path").alias("place"),
    ]


def read_standard(spark: SparkSession, paths: list[str]) -> DataFrame:
    """CSV with plain amounts and wall-clock times at UTC-5."""
    rows = spark.read.options(**_CSV).schema(STANDARD_COLUMNS).csv(paths)
    return rows.select(
        _row("settlement_id", "order_id", parse_money("settled_amount"), parse_money("fee"), parse_fixed_offset_local("timestamp_est"))
    )


def read_borealis(spark: SparkSession, paths: list[str]) -> DataFrame:
    """CSV parted by semicolons, with decimal commas and UTC times."""
    rows = spark.read.options(**_CSV, sep=";").schema(BOREALIS_COLUMNS).csv(paths)
    money = lambda name: parse_money(F.replace(F.col(name), F.lit(","), F.lit(".")))
    at = parse_utc_instant(F.concat("booked_utc", F.lit("Z")))
    return rows.select(_row("transfer_id", "merchant_reference", money("paid_out"), money("commission"), at))


def read_cinder(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One JSON record with the list of settlements, amounts in cents and times in seconds since 1970."""
    rows = spark.read.schema(CINDER_RECORD).option("mode", "FAILFAST").json(paths)
    rows = rows.select(F.explode("settlements").alias("s"), "_metadata")
    money = lambda name: (F.col(name).cast("decimal(18,0)") / 100).cast("decimal(10,2)")
    return rows.select(_row("s.id", "s.order", money("s.amount_cents"), money("s.fee_cents"), F.timestamp_seconds("s.settled_at")))


LAYOUTS: dict[str, Callable[[SparkSession, list[str]], DataFrame]] = {"gw_borealis": read_borealis, "gw_cinder": read_cinder}


def read_gateway_reports(spark: SparkSession, reports: Iterable[tuple[str, str, int]]) -> DataFrame:
    """Silver settlements of all ``reports`` (path, gateway, batch_id); gateways without a layout of their own send CSV."""
    by_layout: dict[Callable, list[str]] = {}
    places = []
    for path, gateway, batch in reports:
        by_layout.setdefault(LAYOUTS.get(gateway, read_standard), []).append(path)
        places.append((_full_path(spark, path), gateway, batch))
    known = spark.createDataFrame(places, "place string, gateway string, batch_id long")
    rows = spark.createDataFrame([], SILVER_SETTLEMENT)
    for read, paths in by_layout.items():
        found = read(spark, paths).withColumn("place", _report_place(F.col("place")))
        rows = rows.unionByName(found.join(known, "place").select(*SILVER_SETTLEMENT.names))
    return rows


def _full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, as :func:`_report_place` gives it."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = given.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(given).toString()
    return full.partition(":")[2].lstrip("/")


def _report_place(file_path: Column) -> Column:
    """The report that a file belongs to: itself, or the folder around a part."""
    # paths are given as in urls, but with a plus sign for itself
    plain = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.regexp_replace(plain, "^[^:/]+:/*", ""), "/part-[^/]*$", "")
