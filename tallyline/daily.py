"""The daily reconciliation of feed files, as a script for ``spark-submit`` or ``python -m tallyline.daily``.

Paths come from the command line or from the environment variables LEDGER_PATH, SETTLEMENT_PATH and OUTPUT_PATH.
"""

from __future__ import annotations

import argparse
import os

from tallyline.operators.metrics import breaks_by_reason
from tallyline.plans.pipeline import BREAK_TABLE, Layout, reconcile_files
from tallyline.session import build_session


def main(args: list[str] | None = None) -> None:
    """Reconcile the files, replace the gold table, and print how many breaks there are for each reason."""
    parser = argparse.ArgumentParser(prog="tallyline.daily", description=main.__doc__)
    for name, what in (("ledger", "folder of ledger files"), ("settlement", "folder of settlement files"), ("output", "root of all layers")):
        default = os.environ.get(f"{name.upper()}_PATH")
        parser.add_argument(f"--{name}", default=default, required=default is None, help=f"{what} ({name.upper()}_PATH)")
    parser.add_argument("--as-of", help="time of the run, as ISO text in UTC; now by default")
    parser.add_argument("--table", default=BREAK_TABLE, help="name of the gold table")
    parser.add_argument("--no-line-breaks", action="store_true", help="no value holds a line break: read large files in splits")
    chosen = parser.parse_args(args)
    spark = build_session()
    gold = reconcile_files(
        spark, chosen.ledger, chosen.settlement, Layout(chosen.output), chosen.as_of, chosen.table, not chosen.no_line_breaks
    )
    breaks_by_reason(gold).show(truncate=False)


if __name__ == "__main__":
    main()
