"""Reports in every layout, written by hand for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from tallyline.sources.reports import read_gateway_reports

AT = dt.datetime(2026, 7, 1, 12, 30)


def test_reports_of_every_layout(spark, tmp_path):
    text = ' é;,"x"\nnext '
    quoted = '"' + text.replace('"', '""') + '"'
    (tmp_path / "one + 1.csv").write_text(
        "booked_utc;merchant_reference;commission;paid_out;transfer_id\n" f"2026-07-01T12:30:00;{quoted};0,20;-1234,5;B1\n;;;;B2\n"
    )
    seconds = int(AT.replace(tzinfo=dt.UTC).timestamp())
    settlements = [{"id": "C1", "order": text, "amount_cents": 7, "fee_cents": -150, "settled_at": seconds}, {"id": "C2"}]
    (tmp_path / "two.json").write_text(json.dumps({"settlements": settlements}))
    parts = tmp_path / "three"
    parts.mkdir()
    header = "settlement_id,order_id,settled_amount,fee,timestamp_est\n"
    (parts / "part-0.csv").write_text(header + f"D1,{quoted},10,0.1,2026-07-01T07:30:00\n")
    (parts / "part-1.csv").write_text(header + "D2,,,,\n")
    reports = [("one + 1.csv", "gw_borealis", 1), ("two.json", "gw_cinder", 2), ("three", "gw_new", 3)]
    got = read_gateway_reports(spark, [(str(tmp_path / name), *rest) for name, *rest in reports])
    assert {tuple(r) for r in got.collect()} == {
        ("B1", text, D("-1234.50"), D("0.20"), AT, "gw_borealis", 1),
        ("B2", None, None, None, None, "gw_borealis", 1),
        ("C1", text, D("0.07"), D("-1.50"), AT, "gw_cinder", 2),
        ("C2", None, None, None, None, "gw_cinder", 2),
        ("D1", text, D("10.00"), D("0.10"), AT, "gw_new", 3),
        ("D2", None, None, None, None, "gw_new", 3),
    }
    assert read_gateway_reports(spark, []).count() == 0
