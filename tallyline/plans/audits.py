"""Audit, deduplication and control reports over a folder of feed tables.

Each job takes the session and the folder holding the feed tables and returns a lazy DataFrame.
Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.operators import audits, dedup, rematch, rules
from tallyline.operators.pairing import pair_feeds
from tallyline.plans.file_store import load_files, read_files
from tallyline.plans.tables import (
    LATEST_LANDING_SQL,
    NORMALIZED_FEEDS_SQL,
    feed_batches,
    latest_landing,
    local_ts_sql,
    money_sql,
    raw_ledger,
    raw_settlements,
    silver_ledger,
    silver_settlements,
    utc_ts_sql,
)
from tallyline.schemas import SILVER_LEDGER, SILVER_SETTLEMENT
from tallyline.session import new_work_dir


def late_settlement_report(spark: SparkSession, root: str, threshold_hours: float = 24.0):
    """Matched payments that settled more than ``threshold_hours`` after the order."""
    return audits.late_settlements(
        silver_ledger(spark, root), silver_settlements(spark, root), threshold_hours
    )


def fee_audit(spark: SparkSession, root: str, rate="0.02", tolerance="0.01") -> DataFrame:
    """Settlements whose fee is missing or off 2% of the ledger amount by more than a cent."""
    return audits.fee_audit(silver_ledger(spark, root), silver_settlements(spark, root), rate, tolerance)


def key_hygiene_matches(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched rows that would pair if ids ignored case and surrounding white space."""
    return audits.key_hygiene_matches(silver_ledger(spark, root), silver_settlements(spark, root))


def unsettled_order_aging(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Ledger orders no settlement carries, with whole days waited as of the run time."""
    as_of = latest_landing(spark, root) if as_of is None else as_of
    return audits.unsettled_order_aging(
        silver_ledger(spark, root), silver_settlements(spark, root), as_of
    )


def multi_payout_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders paid under more than one settlement id: split, double paid or unexplained."""
    return audits.multi_payout_orders(silver_ledger(spark, root), silver_settlements(spark, root))


def repeated_settlement_rows(spark: SparkSession, root: str) -> DataFrame:
    """Settlement ids on more than one raw row, and whether the copies agree."""
    return dedup.repeated_settlement_rows(raw_settlements(spark, root))


def ledger_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw ledger records sent more than once."""
    return dedup.ledger_repeated_rows(raw_ledger(spark, root)).select(
        *dedup.LEDGER_RECORD, "copies", "file_count", "first_batch_id"
    )


def deduplicated_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Silver ledger with one row per distinct record."""
    return dedup.deduplicated_ledger(silver_ledger(spark, root))


def deduplicated_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Silver settlements with one row per settlement id."""
    return dedup.deduplicated_settlements(silver_settlements(spark, root))


def reconcile_deduplicated(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Key-rule breaks after removing repeated rows from both feeds."""
    as_of = latest_landing(spark, root) if as_of is None else as_of
    ledger = dedup.deduplicated_ledger(silver_ledger(spark, root)).drop("first_batch_id", "copies")
    settlements = dedup.deduplicated_settlements(silver_settlements(spark, root)).drop("copies")
    return rules.key_rule_breaks(pair_feeds(ledger, settlements), as_of=as_of)


def gateway_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway and settlement day: rows, distinct payouts, cash settled and fees."""
    return audits.gateway_daily_totals(silver_settlements(spark, root))


def daily_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: ledger value against cash settled and fees."""
    return audits.daily_control_totals(silver_ledger(spark, root), silver_settlements(spark, root))


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows, late rows, unreadable times and landing delay."""
    return audits.feed_file_audit(
        silver_ledger(spark, root), silver_settlements(spark, root), feed_batches(spark, root)
    )


def normalization_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per feed column: values missing in the text and values lost in parsing."""
    return audits.normalization_quality(raw_ledger(spark, root), raw_settlements(spark, root))


def daily_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per order day: ledger rows, clean pairs, broken rows and the match rate."""
    return audits.daily_match_rate(silver_ledger(spark, root), silver_settlements(spark, root))


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts and order ids per order day."""
    return audits.approx_daily_customers(silver_ledger(spark, root))


def approx_settlement_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of settlement lag per gateway."""
    return audits.approx_lag_quantiles(silver_ledger(spark, root), silver_settlements(spark, root))


def gateway_fee_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway and settlement day: effective fee rate and its change from the day before."""
    return audits.gateway_fee_rates(silver_settlements(spark, root))


def settlement_lag_by_gateway_day(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway and order day: matched pairs by settlement lag band, mean and longest lag."""
    return audits.settlement_lag_profile(silver_ledger(spark, root), silver_settlements(spark, root))


def _by_file(rows: DataFrame, files: DataFrame, schema: StructType) -> DataFrame:
    """The rows from a store that their files were loaded into, the first of them twice."""
    spark = rows.sparkSession
    store = new_work_dir(spark, "merged-files")
    done = load_files(rows, files, store)
    load_files(rows, files, store, redo=tuple(done[:1]))
    return read_files(spark, store, schema)


def settlement_upsert_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Silver settlements with one row per settlement id; files that land later replace earlier copies."""
    files = feed_batches(spark, root).where("feed = 'settlements'")
    rows = _by_file(silver_settlements(spark, root), files, SILVER_SETTLEMENT)
    return dedup.latest_settlements(rows).select(*SILVER_SETTLEMENT.names)


def ledger_upsert_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Silver ledger rows where a file that lands later replaces all earlier rows of the order ids in it."""
    files = feed_batches(spark, root).where("feed = 'orders'")
    rows = _by_file(silver_ledger(spark, root), files, SILVER_LEDGER)
    return dedup.latest_order_rows(rows).select(*SILVER_LEDGER.names)


# --- reference SQL -------------------------------------------------------------------------

def orphan_rematch(spark: SparkSession, root: str, window_days: int = 8) -> DataFrame:
    """Links between unpaired orders and unpaired settlements of equal amount, 0-8 days apart."""
    return rematch.orphan_rematch(
        silver_ledger(spark, root), silver_settlements(spark, root), window_days
    )


def rematched_breaks(spark: SparkSession, root: str, window_days: int = 8, as_of=None) -> DataFrame:
    """Key-rule breaks left once re-matching links explain an order and a settlement.

    An order and a settlement that lost their shared id show up as two breaks; each link found
    by ``orphan_rematch`` removes both, and every other break stays as it is.
    """
    ledger, settlements = silver_ledger(spark, root), silver_settlements(spark, root)
    as_of = latest_landing(spark, root) if as_of is None else as_of
    breaks = rules.key_rule_breaks(pair_feeds(ledger, settlements), as_of=as_of)
    links = rematch.kept_links(ledger, settlements, window_days)
    return rematch.breaks_after_rematch(breaks, links)


_PAIRS = f"""WITH {NORMALIZED_FEEDS_SQL},
matched AS (
  SELECT l.order_id, l.user_id, l.amount, l.timestamp_utc AS order_timestamp,
         s.settlement_id, s.settled_amount, s.fee, s.timestamp_utc AS settlement_timestamp,
         s.gateway
  FROM ledger l JOIN settlements s ON l.order_id = s.order_id)"""

_HOURS = "(epoch_us(settlement_timestamp) - epoch_us(order_timestamp)) / 3600000000.0"

LATE_SETTLEMENT_SQL = (
    _PAIRS
    + f""" SELECT order_id, settlement_id, order_timestamp, settlement_timestamp,
       {_HOURS} AS lag_hours
FROM matched WHERE {_HOURS} > 24"""
)

FEE_AUDIT_SQL = (
    _PAIRS
    + """, f AS (SELECT order_id, settlement_id, amount, fee,
                 round(amount * 0.02, 2)::DECIMAL(10,2) AS expected_fee FROM matched
          WHERE amount IS NOT NULL)
SELECT *, (fee - expected_fee)::DECIMAL(11,2) AS fee_gap FROM f
WHERE fee IS NULL OR abs(fee - expected_fee) > 0.01"""
)

_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _hyg(c: str) -> str:
    return f"upper(regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g'))"


KEY_HYGIENE_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
lone_l AS (SELECT * FROM ledger l WHERE order_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM settlements s WHERE s.order_id = l.order_id)),
lone_s AS (SELECT * FROM settlements s WHERE order_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.order_id = s.order_id))
SELECT l.order_id AS ledger_order_id, s.order_id AS settlement_order_id, l.amount,
       s.settled_amount, s.settlement_id
FROM lone_l l JOIN lone_s s ON {_hyg('l.order_id')} = {_hyg('s.order_id')}"""

UNSETTLED_AGING_SQL = f"""WITH {NORMALIZED_FEEDS_SQL}
SELECT order_id, user_id, amount, timestamp_utc,
       floor((epoch_us({LATEST_LANDING_SQL}) - epoch_us(timestamp_utc)) / 86400000000.0)::INTEGER
         AS age_days
FROM ledger l WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM settlements s WHERE s.order_id = l.order_id)"""

MULTI_PAYOUT_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
one AS (SELECT * FROM settlements QUALIFY row_number() OVER (
          PARTITION BY settlement_id ORDER BY batch_id, settled_amount) = 1),
per AS (SELECT order_id, count(*)::BIGINT AS payout_count,
               sum(settled_amount)::DECIMAL(20,2) AS settled_total,
               bool_and(settled_amount IS NOT NULL) AS all_paid,
               list(settled_amount) AS paid
        FROM one WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2),
la AS (SELECT order_id, CASE WHEN count(DISTINCT amount) = 1 THEN min(amount) END AS ledger_amount
       FROM ledger WHERE order_id IS NOT NULL AND amount IS NOT NULL GROUP BY order_id)
SELECT p.order_id, payout_count, settled_total, la.ledger_amount::DECIMAL(10,2) AS ledger_amount,
       CASE WHEN la.ledger_amount = settled_total THEN 'split'
            WHEN all_paid AND list_min(paid) = la.ledger_amount AND list_max(paid) = la.ledger_amount
              THEN 'double_paid'
            ELSE 'unexplained' END AS kind
FROM per p LEFT JOIN la ON p.order_id = la.order_id"""

REPEATED_SETTLEMENT_SQL = """SELECT settlement_id, count(*)::BIGINT AS row_count,
       count(DISTINCT batch_id)::BIGINT AS file_count, min(batch_id) AS first_batch_id,
       count(DISTINCT (order_id, settled_amount, fee, timestamp_est, gateway)) = 1 AS identical
FROM settlement_feed GROUP BY settlement_id HAVING count(*) >= 2"""

LEDGER_REPEATED_SQL = """SELECT order_id, user_id, amount, timestamp_utc, count(*)::BIGINT AS copies,
       count(DISTINCT batch_id)::BIGINT AS file_count, min(batch_id) AS first_batch_id
FROM ledger_feed GROUP BY ALL HAVING count(*) >= 2"""

DEDUP_LEDGER_SQL = f"""WITH {NORMALIZED_FEEDS_SQL}
SELECT order_id, user_id, amount, timestamp_utc, min(batch_id) AS first_batch_id,
       count(*)::BIGINT AS copies FROM ledger GROUP BY ALL"""

_DEDUP_SETTLEMENTS = """dedup_s AS (
  SELECT settlement_id, order_id, settled_amount, fee, timestamp_utc, gateway, batch_id,
         count(*) OVER (PARTITION BY settlement_id)::BIGINT AS copies
  FROM settlements QUALIFY row_number() OVER (PARTITION BY settlement_id
                                               ORDER BY batch_id, settled_amount) = 1)"""

DEDUP_SETTLEMENTS_SQL = f"WITH {NORMALIZED_FEEDS_SQL}, {_DEDUP_SETTLEMENTS} SELECT * FROM dedup_s"

RECONCILE_DEDUP_SQL = f"""WITH {NORMALIZED_FEEDS_SQL}, {_DEDUP_SETTLEMENTS},
dedup_l AS (SELECT DISTINCT order_id, user_id, amount, timestamp_utc FROM ledger),
pairs AS (SELECT l.order_id AS lo, l.amount, s.order_id AS so, s.settled_amount, s.fee
          FROM dedup_l l FULL OUTER JOIN dedup_s s ON l.order_id = s.order_id)
SELECT coalesce(lo, so) AS order_id, amount AS internal_amount, settled_amount AS gateway_amount,
       fee AS gateway_fee,
       CASE WHEN lo IS NULL THEN 'Missing in Internal' WHEN so IS NULL THEN 'Missing in Gateway'
            ELSE 'Amount Mismatch' END AS discrepancy_reason,
       {LATEST_LANDING_SQL} AS reconciled_at
FROM pairs WHERE lo IS NULL OR so IS NULL OR amount <> settled_amount"""

GATEWAY_DAILY_SQL = f"""WITH {NORMALIZED_FEEDS_SQL}
SELECT gateway, timestamp_utc::DATE AS settlement_date, count(*)::BIGINT AS row_count,
       count(DISTINCT settlement_id)::BIGINT AS payout_count,
       coalesce(sum(settled_amount), 0)::DECIMAL(20,2) AS settled_total,
       coalesce(sum(fee), 0)::DECIMAL(20,2) AS fee_total
FROM settlements WHERE timestamp_utc IS NOT NULL GROUP BY 1, 2"""

DAILY_CONTROL_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
l AS (SELECT timestamp_utc::DATE AS day, count(*) AS n, coalesce(sum(amount), 0) AS t
      FROM ledger WHERE timestamp_utc IS NOT NULL GROUP BY 1),
s AS (SELECT timestamp_utc::DATE AS day, count(*) AS n, coalesce(sum(settled_amount), 0) AS t,
             coalesce(sum(fee), 0) AS f FROM settlements WHERE timestamp_utc IS NOT NULL GROUP BY 1)
SELECT coalesce(l.day, s.day) AS day, coalesce(l.n, 0)::BIGINT AS ledger_rows,
       coalesce(l.t, 0)::DECIMAL(20,2) AS ledger_total, coalesce(s.n, 0)::BIGINT AS settlement_rows,
       coalesce(s.t, 0)::DECIMAL(20,2) AS settled_total, coalesce(s.f, 0)::DECIMAL(20,2) AS fee_total,
       (coalesce(l.t, 0) - coalesce(s.t, 0) - coalesce(s.f, 0))::DECIMAL(22,2) AS gap
FROM l FULL OUTER JOIN s ON l.day = s.day"""

FEED_FILE_AUDIT_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
r AS (SELECT batch_id, 'orders' AS feed, timestamp_utc FROM ledger
      UNION ALL SELECT batch_id, 'settlements', timestamp_utc FROM settlements)
SELECT b.batch_id, b.feed, b.gateway, b.business_date, count(r.batch_id)::BIGINT AS row_count,
       count(*) FILTER (WHERE r.timestamp_utc::DATE < b.business_date)::BIGINT AS late_rows,
       count(*) FILTER (WHERE r.batch_id IS NOT NULL AND r.timestamp_utc IS NULL)::BIGINT
         AS bad_time_rows,
       (epoch_us(b.landed_at) - epoch_us((b.business_date + 1)::TIMESTAMP)) / 3600000000.0
         AS landing_delay_hours
FROM feed_batches b LEFT JOIN r ON r.batch_id = b.batch_id AND r.feed = b.feed
GROUP BY b.batch_id, b.feed, b.gateway, b.business_date, b.landed_at"""

def _quality_sql(feed: str, table: str, specs) -> str:
    parts = []
    for raw, parsed in specs:
        missing = f"coalesce({raw}, '') = ''"
        parts.append(
            f"SELECT '{feed}' AS feed, '{raw}' AS column_name, count(*)::BIGINT AS row_count, "
            f"count(*) FILTER (WHERE {missing})::BIGINT AS raw_missing, "
            f"count(*) FILTER (WHERE NOT ({missing}) AND ({parsed}) IS NULL)::BIGINT AS parse_failed "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


NORMALIZATION_QUALITY_SQL = (
    _quality_sql(
        "ledger",
        "ledger_feed",
        [
            ("order_id", "nullif(order_id, '')"),
            ("user_id", "nullif(user_id, '')"),
            ("amount", money_sql("amount")),
            ("timestamp_utc", utc_ts_sql("timestamp_utc")),
        ],
    )
    + "\nUNION ALL\n"
    + _quality_sql(
        "settlement",
        "settlement_feed",
        [
            ("settlement_id", "nullif(settlement_id, '')"),
            ("order_id", "nullif(order_id, '')"),
            ("settled_amount", money_sql("settled_amount")),
            ("fee", money_sql("fee")),
            ("timestamp_est", local_ts_sql("timestamp_est")),
        ],
    )
)

DAILY_MATCH_RATE_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
ps AS (SELECT order_id, min(settled_amount) AS lo, max(settled_amount) AS hi
       FROM settlements WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT l.timestamp_utc::DATE AS order_date,
             (ps.order_id IS NOT NULL AND NOT coalesce(l.amount IS NOT NULL AND ps.lo IS NOT NULL
                AND (ps.lo <> l.amount OR ps.hi <> l.amount), false)) AS clean
      FROM ledger l LEFT JOIN ps ON l.order_id = ps.order_id WHERE l.timestamp_utc IS NOT NULL)
SELECT order_date, count(*)::BIGINT AS ledger_rows, count(*) FILTER (WHERE clean)::BIGINT AS matched_rows,
       count(*) FILTER (WHERE NOT clean)::BIGINT AS broken_rows,
       (count(*) FILTER (WHERE clean))::DOUBLE / count(*) AS match_rate
FROM r GROUP BY order_date"""

_RANKED = """ranked_{t} AS (
  SELECT x.*, b.landed_at, row_number() OVER () AS _rn FROM {t} x
  JOIN feed_batches b ON x.batch_id = b.batch_id)"""

SETTLEMENT_UPSERT_SQL = f"""WITH {NORMALIZED_FEEDS_SQL}, {_RANKED.format(t='settlements')}
SELECT settlement_id, order_id, settled_amount, fee, timestamp_utc, gateway, batch_id
FROM ranked_settlements QUALIFY row_number() OVER (PARTITION BY settlement_id
                                                    ORDER BY landed_at DESC, batch_id DESC) = 1"""

LEDGER_UPSERT_SQL = f"""WITH {NORMALIZED_FEEDS_SQL}, {_RANKED.format(t='ledger')},
latest AS (SELECT order_id, max((landed_at, batch_id)) AS r FROM ranked_ledger
           WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT x.order_id, user_id, amount, timestamp_utc, batch_id FROM ranked_ledger x
JOIN latest USING (order_id) WHERE (x.landed_at, x.batch_id) = latest.r
UNION ALL
SELECT order_id, user_id, amount, timestamp_utc, batch_id FROM ranked_ledger WHERE order_id IS NULL"""

# Integer cents keep the rate exact: round half away from zero of fee / settled to 1e-6.
GATEWAY_FEE_RATE_SQL = f"""WITH {NORMALIZED_FEEDS_SQL},
d AS (SELECT gateway, timestamp_utc::DATE AS settlement_date, count(*)::BIGINT AS priced_rows,
             sum(settled_amount)::DECIMAL(20,2) AS settled_total,
             sum(fee)::DECIMAL(20,2) AS fee_total
      FROM settlements
      WHERE timestamp_utc IS NOT NULL AND fee IS NOT NULL AND settled_amount IS NOT NULL
      GROUP BY 1, 2),
c AS (SELECT *, (fee_total * 100)::HUGEINT AS a, (settled_total * 100)::HUGEINT AS b FROM d),
r AS (SELECT gateway, settlement_date, priced_rows, settled_total, fee_total,
             (CASE WHEN b <> 0 THEN
                (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END
                 * ((abs(a) * 2000000 + abs(b)) // (2 * abs(b))))::DECIMAL(18,0) * 0.000001
              END)::DECIMAL(12,6) AS fee_rate
      FROM c)
SELECT *, (fee_rate - lag(fee_rate) OVER (PARTITION BY gateway ORDER BY settlement_date))
          ::DECIMAL(13,6) AS rate_change
FROM r"""

SETTLEMENT_LAG_PROFILE_SQL = (
    _PAIRS
    + f""", p AS (SELECT gateway, order_timestamp::DATE AS order_date, {_HOURS} AS lag
             FROM matched
             WHERE order_timestamp IS NOT NULL AND settlement_timestamp IS NOT NULL)
SELECT gateway, order_date, count(*)::BIGINT AS pair_count,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS settled_before_order,
       count(*) FILTER (WHERE lag >= 0 AND lag <= 2)::BIGINT AS within_2h,
       count(*) FILTER (WHERE lag > 2 AND lag <= 24)::BIGINT AS within_24h,
       count(*) FILTER (WHERE lag > 24)::BIGINT AS after_24h,
       avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours
FROM p GROUP BY 1, 2"""
)
