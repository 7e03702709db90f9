"""Files and tables: CSV round trips, header checks, table replacement and the fallback read."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime

import pytest

from tallyline.plans import pipeline
from tallyline.plans.jobs import break_dashboard
from tallyline.plans.pipeline import Layout
from tallyline.schemas import RAW_LEDGER
from tallyline.sources.files import (
    read_breaks_with_fallback,
    read_ledger_csv,
    read_sent_ledger,
    read_sent_settlements,
    replace_table,
    write_feed_csv,
)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="tallyline-io-")


def test_csv_keeps_text_exactly(spark):
    rows = [
        ("007", " padded ", "1,000.00", 'say "hi"', 1),
        ("", None, "12.345", "2023-01-01T10:00:00Z", 2),
        ("ünïcode ", "USR-1", "abc", None, 3),
    ]
    df = spark.createDataFrame(rows, RAW_LEDGER)
    path = os.path.join(_folder(), "ledger")
    write_feed_csv(df, path)
    back = {tuple(r) for r in read_ledger_csv(spark, path).collect()}
    assert back == {
        ("007", " padded ", "1,000.00", 'say "hi"', 1),
        (None, None, "12.345", "2023-01-01T10:00:00Z", 2),
        ("ünïcode ", "USR-1", "abc", None, 3),
    }


def test_csv_header_order_is_checked(spark):
    path = os.path.join(_folder(), "swapped")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("user_id,order_id,amount,timestamp_utc,batch_id\nU1,O1,1.00,x,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_ledger_csv(spark, path).collect()


def test_csv_overwrite_replaces(spark):
    path = os.path.join(_folder(), "twice")
    df = spark.createDataFrame([("O1", "U1", "1", "t", 1)], RAW_LEDGER)
    write_feed_csv(df, path)
    write_feed_csv(df, path)
    assert read_ledger_csv(spark, path).count() == 1


def test_table_replaced_whole(spark):
    name = f"breaks_{uuid.uuid4().hex[:8]}"
    path = os.path.join(_folder(), name)
    df = spark.createDataFrame([("A", 1), ("B", 2)], "order_id string, n int")
    replace_table(df, name, path)
    replace_table(df, name, path)
    assert spark.table(name).count() == 2
    replace_table(df.limit(0), name, path)
    assert spark.table(name).count() == 0
    spark.sql(f"DROP TABLE {name}")


def test_fallback_outcomes(spark):
    layout = Layout(_folder())
    missing = f"gold_{uuid.uuid4().hex[:8]}"
    rows, source = read_breaks_with_fallback(spark, missing, layout.snapshot)
    assert source == "none" and rows.count() == 0
    assert "discrepancy_reason" in rows.columns

    snap = spark.createDataFrame(
        [("A", "U", None, None, "S", "1.00", "0.02", None),
         ("B", "U", "1.00", None, "S", None, "0.02", None),
         ("C", "U", "1.00", None, "S", "2.00", "0.02", None),
         ("D", "U", "1.00", None, "S", "1.00", "0.02", None)],
        "order_id string, user_id string, amount string, order_timestamp timestamp, "
        "settlement_id string, settled_amount string, fee string, settlement_timestamp timestamp",
    ).selectExpr("order_id", "user_id", "cast(amount as decimal(10,2)) amount", "order_timestamp",
                 "settlement_id", "cast(settled_amount as decimal(10,2)) settled_amount",
                 "cast(fee as decimal(10,2)) fee", "settlement_timestamp")
    snap.write.parquet(layout.snapshot)
    rows, source = read_breaks_with_fallback(spark, missing, layout.snapshot)
    assert source == "snapshot"
    assert {r.order_id: r.discrepancy_reason for r in rows.collect()} == {
        "A": "Missing in Internal", "B": "Missing in Gateway", "C": "Amount Mismatch",
        "D": "Other",
    }

    gold = f"gold_{uuid.uuid4().hex[:8]}"
    replace_table(spark.createDataFrame([("X", "Amount Mismatch")],
                                        "ORDER_ID string, DISCREPANCY_REASON string"),
                  gold, os.path.join(_folder(), gold))
    rows, source = read_breaks_with_fallback(spark, gold, layout.snapshot)
    assert source == "gold" and rows.columns == ["order_id", "discrepancy_reason", "source"]
    spark.sql(f"DROP TABLE {gold}")


def test_nightly_rerun_is_identical(spark, data_root):
    from tallyline.plans.tables import raw_ledger, raw_settlements

    root = f"{data_root}/sf0.001"
    layout = Layout(_folder())
    db = f"nightly_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    as_of = "2026-12-20 00:00:00"
    args = (spark, raw_ledger(spark, root), raw_settlements(spark, root), layout, as_of, db)
    first = {tuple(r) for r in pipeline.run_nightly(*args).collect()}
    first_count = spark.table(f"{db}.daily_reconciliation_breaks").count()
    second = pipeline.run_nightly(*args)
    assert second.count() == first_count
    assert {tuple(r) for r in second.collect()} == first
    assert spark.read.parquet(layout.snapshot).count() <= 1000
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_csv_keeps_quotes_commas_and_line_breaks(spark):
    rows = [('say "hi", twice', "a\nb", "1,5", "back\\slash", 1), ('"', "c\r\nd", "\\\"", " e ", 2)]
    path = os.path.join(_folder(), "quoted")
    write_feed_csv(spark.createDataFrame(rows, RAW_LEDGER), path)
    assert {tuple(r) for r in read_ledger_csv(spark, path, multi_line=True).collect()} == set(rows)


def test_csv_reads_doubled_quotes(spark):
    path = os.path.join(_folder(), "sent")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write('order_id,user_id,amount,timestamp_utc,batch_id\n"say ""hi"", then",U1,1.00,x,1\n')
    assert read_ledger_csv(spark, path).first().order_id == 'say "hi", then'


def test_daily_job_reads_files_as_sent(spark):
    # Feed rows made up for this test; the files lack the columns that the manifest holds.
    folder = _folder()
    for name, lines in {
        "ledger/orders_1.csv": [
            "order_id,user_id,amount,timestamp_utc",
            'A,"say ""hi"", then\ngo",10.00,2026-11-01T10:00:00Z',
            "B,u2,5.00,2026-11-01T11:00:00Z",
        ],
        "settlements/one_1.csv": [
            "settlement_id,order_id,settled_amount,fee,timestamp_est",
            "S1,A,9.99,0.30,2026-11-01 06:00:00",
        ],
    }.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w", newline="") as file:
            file.write("\n".join(lines) + "\n")
    batches = spark.createDataFrame(
        [("orders_1.csv", None, 7), ("one_1.csv", "one", 8)],
        "file_name string, gateway string, batch_id long",
    )
    sent = read_sent_settlements(spark, f"{folder}/settlements", batches).collect()
    assert [(r.settlement_id, r.gateway, r.batch_id) for r in sent] == [("S1", "one", 8)]
    ledger = read_sent_ledger(spark, f"{folder}/ledger", batches).orderBy("order_id").collect()
    assert [(r.user_id, r.batch_id) for r in ledger] == [('say "hi", then\ngo', 7), ("u2", 7)]

    database = f"sent_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    gold = pipeline.run_nightly_from_files(
        spark, f"{folder}/ledger", f"{folder}/settlements", batches,
        Layout(os.path.join(folder, "out")), datetime(2026, 11, 2), database,
    )
    reasons = {r.order_id: r.discrepancy_reason for r in gold.collect()}
    assert reasons == {"A": "Amount Mismatch", "B": "Missing in Gateway"}


def test_dashboard_leaves_the_gold_table_alone(spark, data_root):
    replace_table(spark.range(3), pipeline.BREAK_TABLE, os.path.join(_folder(), "gold"))
    assert break_dashboard(spark, f"{data_root}/sf0.001").count() > 0
    assert spark.table(pipeline.BREAK_TABLE).count() == 3
