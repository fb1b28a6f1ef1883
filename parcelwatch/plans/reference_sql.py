"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is one complete query over the views ``fulfillments``, ``shop_orders`` and
``order_snapshot``. The tests run them in DuckDB and compare the results with the Spark
jobs as multisets. The run day is the day after the newest ``updated_date_utc``, as in
the jobs. The constants are assembled from the shared building blocks below.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

from parcelwatch.schemas import COMPARISON_COLUMNS, FULFILLMENTS, ORDER_COLUMNS_CARRIED, ORDERS

_RUN_DAY = "params AS (SELECT CAST(max(updated_date_utc) AS DATE) + 1 AS as_of FROM fulfillments)"

_CLEAN = """clean AS (
  SELECT order_id, created_date_utc, updated_date_utc, delivery_status, tracking_number,
         shipping_carrier, shipping_class, distribution_center_id, external_fulfillment_status,
         shipped_date_utc,
         CASE trim(distribution_center_id, ' ')
           WHEN '-1000' THEN 'Transamerican' WHEN '-1001' THEN 'Keystone'
           WHEN '-1002' THEN 'Turn14' WHEN '-1003' THEN 'Turn14' WHEN '-1004' THEN 'Turn14'
           WHEN '-1005' THEN 'Meyer' WHEN '-1006' THEN 'Premier'
           WHEN '-1007' THEN 'Parts Authority' WHEN '3' THEN 'SOSS inFlow' END AS dc
  FROM fulfillments
  WHERE lower(delivery_status) <> 'canceled')"""

_ROW_ORDER = (
    "created_date_utc NULLS FIRST, coalesce(tracking_number, ''), coalesce(delivery_status, ''), "
    "coalesce(shipping_carrier, ''), coalesce(external_fulfillment_status, ''), coalesce(dc, '')"
)


def _list(column: str) -> str:
    return f"string_agg(coalesce({column}, ''), ',' ORDER BY {_ROW_ORDER})"


_JOINED = f"""joined AS (
  SELECT order_id,
         CAST(min(created_date_utc) AS DATE) AS created_date_utc_min,
         {_list('tracking_number')} AS tracking_raw,
         count(tracking_number) AS tracking_number_count,
         {_list('delivery_status')} AS delivery_status_list,
         {_list('shipping_carrier')} AS shipping_carrier_list,
         {_list('external_fulfillment_status')} AS external_fulfillment_status_list,
         {_list('dc')} AS dc_list
  FROM clean GROUP BY order_id)"""


def _strip(expr: str) -> str:
    return f"CASE WHEN {expr} LIKE ',%' THEN substr({expr}, 2) ELSE {expr} END"


_ROLLUP = f"""rollup AS (
  SELECT order_id, created_date_utc_min, {_strip('tracking_raw')} AS tracking_number_list,
         tracking_number_count, delivery_status_list, shipping_carrier_list,
         external_fulfillment_status_list, dc_list
  FROM joined)"""

_ROLLUP_COLUMNS = (
    "order_id, created_date_utc_min, tracking_number_list, tracking_number_count, "
    "delivery_status_list, shipping_carrier_list, external_fulfillment_status_list, dc_list"
)

_FILLED = (
    "public_notes", "private_notes", "flag_description", "order_tags", "payment_method",
    "payment_transaction_id", "shipping_company_name", "billing_company_name", "promotion_code",
)

_ORDER_SELECT = ", ".join(
    f"coalesce({c}, '') AS {c}" if c in _FILLED else c
    for c in ORDERS.fieldNames()
)

_CLEAN_ORDERS = f"clean_orders AS (SELECT {_ORDER_SELECT} FROM shop_orders)"

_ENRICHED = f"""enriched AS (
  SELECT r.*, {', '.join('o.' + c for c in ORDER_COLUMNS_CARRIED)}
  FROM rollup r LEFT JOIN clean_orders o ON r.order_id = o.id)"""

_COMPARISON = """cmp AS (
  SELECT e.*, s.tracking_number_count AS tracking_number_count_existing,
         s.tracking_number_list AS tracking_number_list_existing,
         s.external_fulfillment_status_list AS external_fulfillment_status_list_existing
  FROM enriched e LEFT JOIN order_snapshot s ON e.order_id = s.order_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_PIPELINE = _with(_RUN_DAY, _CLEAN, _JOINED, _ROLLUP, _CLEAN_ORDERS, _ENRICHED, _COMPARISON)
_CMP_COLUMNS = ", ".join(COMPARISON_COLUMNS)

# Rule predicates over ``cmp`` joined with ``params``.
_MULTITRACKS = (
    "tracking_number_count_existing >= 1 AND tracking_number_count > tracking_number_count_existing "
    "AND created_date_utc_min >= as_of - 30"
)
_UNSHIPPED = (
    "tracking_number_count = 0 AND created_date_utc_min >= as_of - 30 AND created_date_utc_min <= "
    "as_of - (2 + CASE isodow(as_of) WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 3 THEN 0 WHEN 4 THEN 0 "
    "WHEN 5 THEN 0 END)"
)
_FAILED = "contains(lower(external_fulfillment_status_list), 'fail') AND created_date_utc_min >= as_of - 2"
_NEWLY_FAILED = (
    f"{_FAILED} AND NOT contains(lower(external_fulfillment_status_list_existing), 'fail')"
)
_INTERNATIONAL = "lower(shipping_country) NOT IN ('us', 'united states', 'united states of america')"
_PO_BOX = "(" + " OR ".join(
    f"contains(lower(shipping_address_line1), '{m}')"
    for m in ("po box", "p.o. box", "post office box", "pst off box", "p.o box", "usps box")
) + ")"
_WATCHED = "contains(lower(dc_list), 'soss')"

DAILY_RULE_PREDICATES = {
    "multitracks": _MULTITRACKS,
    "unshipped_warning": _UNSHIPPED,
    "fail_warning": _FAILED,
    "international_warning": _INTERNATIONAL,
    "po_box_warning": _PO_BOX,
    "sossinflow_order": _WATCHED,
}


def _rule_rows(predicate: str) -> str:
    return f"{_PIPELINE}SELECT {_CMP_COLUMNS} FROM cmp, params WHERE {predicate}"


_MATCHES = "matches AS (" + "\n  UNION ALL ".join(
    f"SELECT '{name}' AS rule, cmp.* FROM cmp, params WHERE {pred}"
    for name, pred in DAILY_RULE_PREDICATES.items()
) + ")"

CLEAN_FULFILLMENTS_SQL = _with(_CLEAN) + "SELECT * FROM clean"
CLEAN_ORDERS_SQL = f"SELECT {_ORDER_SELECT} FROM shop_orders"
ORDER_ROLLUP_SQL = _with(_CLEAN, _JOINED, _ROLLUP) + "SELECT * FROM rollup"
ENRICHED_ORDER_LEVEL_SQL = _with(_CLEAN, _JOINED, _ROLLUP, _CLEAN_ORDERS, _ENRICHED) + "SELECT * FROM enriched"
SNAPSHOT_COMPARISON_SQL = f"{_PIPELINE}SELECT {_CMP_COLUMNS} FROM cmp"

ADDITIONAL_PACKAGES_SQL = _rule_rows(_MULTITRACKS)
UNSHIPPED_ORDERS_SQL = _rule_rows(_UNSHIPPED)
FAILED_FULFILLMENTS_SQL = _rule_rows(_FAILED)
NEWLY_FAILED_FULFILLMENTS_SQL = _rule_rows(_NEWLY_FAILED)
INTERNATIONAL_ORDERS_SQL = _rule_rows(_INTERNATIONAL)
PO_BOX_ORDERS_SQL = _rule_rows(_PO_BOX)
WATCHED_CENTER_ORDERS_SQL = _rule_rows(_WATCHED)

FULFILLMENT_ALERT_RUN_SQL = (
    _PIPELINE.rstrip("\n") + ",\n" + _MATCHES + "\nSELECT DISTINCT rule, order_id FROM matches"
)

ORDER_ROLLUP_COLLAPSED_SQL = _with(_CLEAN, _JOINED) + (
    "SELECT order_id, created_date_utc_min, "
    + _strip("replace(replace(tracking_raw, ',,', ','), ',,', ',')")
    + " AS tracking_number_list, tracking_number_count, delivery_status_list, "
    "shipping_carrier_list, external_fulfillment_status_list, dc_list FROM joined"
)

WIDTH_LIMITED_ROLLUP_SQL = _with(_CLEAN, _JOINED) + (
    "SELECT order_id, created_date_utc_min, "
    + _strip("substr(tracking_raw, 1, 250)")
    + " AS tracking_number_list, tracking_number_count, "
    "substr(delivery_status_list, 1, 100) AS delivery_status_list, "
    "substr(shipping_carrier_list, 1, 100) AS shipping_carrier_list, "
    "substr(external_fulfillment_status_list, 1, 100) AS external_fulfillment_status_list, "
    "substr(dc_list, 1, 250) AS dc_list FROM joined"
)

_TRACKED = f"""tracked AS (
  SELECT order_id, count(*) AS tracking_number_count,
         string_agg(tracking_number, ',' ORDER BY {_ROW_ORDER}) AS tracking_number_list,
         string_agg(delivery_status, ',' ORDER BY {_ROW_ORDER}) AS delivery_status_list,
         string_agg(shipping_carrier, ',' ORDER BY {_ROW_ORDER}) AS shipping_carrier_list
  FROM clean WHERE tracking_number IS NOT NULL GROUP BY order_id)"""

TRACKED_ROLLUP_SQL = _with(_CLEAN, _TRACKED) + "SELECT * FROM tracked"

FULFILLMENT_TRACKING_COUNTS_SQL = _with(_CLEAN) + """SELECT *,
  CASE WHEN order_id IS NULL THEN 0 ELSE count(tracking_number) OVER (PARTITION BY order_id) END AS order_tracking_count
FROM clean"""

FULFILLMENT_INGEST_SQL = (
    "SELECT order_id, created_date_utc, updated_date_utc, delivery_status, tracking_number, "
    "shipping_carrier, shipping_class, distribution_center_id, external_fulfillment_status, "
    "shipped_date_utc FROM fulfillments"
)
ORDER_INGEST_SQL = f"SELECT {', '.join(ORDERS.fieldNames())} FROM shop_orders"

# -- audits --------------------------------------------------------------------------------
DUPLICATE_FULFILLMENTS_SQL = (
    "SELECT order_id, tracking_number, count(*) AS n FROM fulfillments "
    "GROUP BY order_id, tracking_number HAVING count(*) > 1"
)
DUPLICATE_ORDERS_SQL = "SELECT id, count(*) AS n FROM shop_orders GROUP BY id HAVING count(*) > 1"
ROLLUP_GRAIN_CHECK_SQL = _with(_CLEAN, _JOINED, _ROLLUP) + """SELECT count(*) AS rollup_rows,
  count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS distinct_order_ids,
  count(*) = count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS one_row_per_order
FROM rollup"""
DISTINCT_DC_LISTS_SQL = _with(_CLEAN, _JOINED) + "SELECT DISTINCT dc_list FROM joined ORDER BY dc_list"
LATEST_FULFILLMENT_UPDATES_SQL = FULFILLMENT_INGEST_SQL + " ORDER BY updated_date_utc DESC NULLS LAST"
ORDERS_WITHOUT_SHIPMENTS_SQL = _with(_CLEAN) + """SELECT o.id, coalesce(r.n, 0) AS raw_shipment_rows
FROM (SELECT DISTINCT id FROM shop_orders WHERE id IS NOT NULL) o
LEFT JOIN (SELECT order_id, count(*) AS n FROM fulfillments GROUP BY order_id) r ON r.order_id = o.id
WHERE o.id NOT IN (SELECT order_id FROM clean WHERE order_id IS NOT NULL)"""
ORPHAN_FULFILLMENTS_SQL = _with(_CLEAN) + """SELECT order_id, count(*) AS shipment_rows,
  min(created_date_utc) AS first_created
FROM clean WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
GROUP BY order_id"""
UNKNOWN_CENTER_IDS_SQL = _with(_CLEAN) + """SELECT distribution_center_id, count(*) AS rows,
  count(DISTINCT order_id) AS orders FROM clean WHERE dc IS NULL GROUP BY distribution_center_id"""
SHIPPING_COUNTRY_SPELLINGS_SQL = """SELECT shipping_country, count(*) AS order_rows,
  lower(shipping_country) NOT IN ('us', 'united states', 'united states of america') AS international
FROM shop_orders GROUP BY shipping_country"""


def _over(name: str, expr: str, width: int) -> str:
    return f"CASE WHEN length({expr}) > {width} THEN '{name}' END"


TRUNCATION_RISK_ORDERS_SQL = _with(_CLEAN, _JOINED) + """, flagged AS (
  SELECT order_id, list_sort(list_filter([
    """ + ",\n    ".join([
    _over("tracking_number_list", "tracking_raw", 250),
    _over("delivery_status_list", "delivery_status_list", 100),
    _over("shipping_carrier_list", "shipping_carrier_list", 100),
    _over("external_fulfillment_status_list", "external_fulfillment_status_list", 100),
    _over("dc_list", "dc_list", 250),
]) + """], lambda x: x IS NOT NULL)) AS cut_lists,
    contains(lower(external_fulfillment_status_list), 'fail')
      AND NOT contains(lower(substr(external_fulfillment_status_list, 1, 100)), 'fail') AS hides_fail,
    contains(lower(dc_list), 'soss') AND NOT contains(lower(substr(dc_list, 1, 250)), 'soss') AS hides_soss
  FROM joined)
SELECT * FROM flagged WHERE len(cut_lists) > 0"""

INVALID_SHIPPED_DATES_SQL = """SELECT shipped_date_utc, count(*) AS rows FROM fulfillments
WHERE shipped_date_utc IS NOT NULL AND NOT coalesce(
  (regexp_full_match(shipped_date_utc, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
     AND try_strptime(shipped_date_utc, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  OR (regexp_full_match(shipped_date_utc, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z?')
     AND try_strptime(rtrim(shipped_date_utc, 'Z'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
  OR (regexp_full_match(shipped_date_utc, '\\d{2}/\\d{2}/\\d{4}')
     AND try_strptime(shipped_date_utc, '%m/%d/%Y') IS NOT NULL), false)
GROUP BY shipped_date_utc"""

FULFILLMENT_EXACT_DEDUP_SQL = f"SELECT DISTINCT * FROM ({FULFILLMENT_INGEST_SQL})"

FULFILLMENT_VALIDATION_SQL = f"""WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, created_date_utc, updated_date_utc,
    delivery_status, tracking_number, shipping_carrier, shipping_class, distribution_center_id,
    external_fulfillment_status, shipped_date_utc) AS copy_no
  FROM ({FULFILLMENT_INGEST_SQL})),
reasoned AS (
  SELECT * EXCLUDE (copy_no), list_sort(list_filter([
    CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
    CASE WHEN created_date_utc IS NULL THEN 'missing_created' END,
    CASE WHEN updated_date_utc < created_date_utc THEN 'updated_before_created' END,
    CASE WHEN copy_no > 1 THEN 'repeated_row' END], lambda x: x IS NOT NULL)) AS reasons
  FROM numbered)
SELECT *, len(reasons) = 0 AS valid FROM reasoned"""

ORDER_VALIDATION_SQL = """WITH counted AS (
  SELECT id, total_price, shipping_country,
         CASE WHEN id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY id) END AS n
  FROM shop_orders),
reasoned AS (
  SELECT id, list_sort(list_filter([
    CASE WHEN id IS NULL THEN 'missing_id' END,
    CASE WHEN n > 1 THEN 'repeated_id' END,
    CASE WHEN total_price < 0 THEN 'negative_total' END,
    CASE WHEN shipping_country IS NULL OR trim(shipping_country, ' ') = '' THEN 'missing_country' END],
    lambda x: x IS NOT NULL)) AS reasons
  FROM counted)
SELECT id, reasons, len(reasons) = 0 AS valid FROM reasoned"""

# -- changes against the snapshot -----------------------------------------------------------
_ROLLUP_VIEWS = _with(_CLEAN, _JOINED, _ROLLUP)
VANISHED_SNAPSHOT_ORDERS_SQL = _ROLLUP_VIEWS + """SELECT order_id, tracking_number_count,
  external_fulfillment_status_list FROM order_snapshot s
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rollup r WHERE r.order_id = s.order_id)"""
NEW_ORDERS_SINCE_SNAPSHOT_SQL = _ROLLUP_VIEWS + """SELECT * FROM rollup r
WHERE NOT EXISTS (SELECT 1 FROM order_snapshot s WHERE s.order_id = r.order_id)"""
TRACKING_COUNT_CHANGES_SQL = _ROLLUP_VIEWS + """SELECT r.order_id, s.tracking_number_count AS count_existing,
  r.tracking_number_count AS count_now, r.tracking_number_count - s.tracking_number_count AS delta
FROM rollup r JOIN order_snapshot s ON r.order_id = s.order_id
WHERE r.tracking_number_count <> s.tracking_number_count"""
FULFILLMENT_STATUS_CHANGES_SQL = _ROLLUP_VIEWS + """SELECT r.order_id,
  s.external_fulfillment_status_list AS status_existing,
  r.external_fulfillment_status_list AS status_now,
  contains(lower(r.external_fulfillment_status_list), 'fail')
    AND NOT contains(lower(s.external_fulfillment_status_list), 'fail') AS became_failed
FROM rollup r JOIN order_snapshot s ON r.order_id = s.order_id
WHERE r.external_fulfillment_status_list IS DISTINCT FROM s.external_fulfillment_status_list"""

# -- monitoring --------------------------------------------------------------------------------
CENTER_DAILY_SHIPMENTS_SQL = _with(_CLEAN) + """SELECT CAST(created_date_utc AS DATE) AS day, dc,
  count(*) AS shipment_rows, count(DISTINCT order_id) AS orders, count(tracking_number) AS tracked
FROM clean GROUP BY ALL"""
CARRIER_CENTER_MIX_SQL = _with(_CLEAN) + """, counted AS (
  SELECT dc, upper(trim(shipping_carrier, ' ')) AS carrier, count(*) AS shipment_rows
  FROM clean GROUP BY ALL)
SELECT dc, carrier, shipment_rows, shipment_rows / sum(shipment_rows) OVER (PARTITION BY dc) AS share
FROM counted"""
FAILURE_RATE_BY_CENTER_SQL = _with(_CLEAN) + """SELECT dc, count(*) AS shipment_rows,
  count(*) FILTER (WHERE contains(lower(external_fulfillment_status), 'fail')) AS failed_rows,
  count(*) FILTER (WHERE contains(lower(external_fulfillment_status), 'fail')) / count(*) AS failure_rate
FROM clean GROUP BY dc"""
_LAGS = """lags AS (
  SELECT c.dc, (epoch_us(c.created_date_utc) - epoch_us(o.ordered_at)) / 3600000000.0 AS lag_hours
  FROM clean c JOIN (SELECT id, min(created_date_utc) AS ordered_at FROM shop_orders
                     WHERE id IS NOT NULL AND created_date_utc IS NOT NULL GROUP BY id) o
    ON c.order_id = o.id
  WHERE c.tracking_number IS NOT NULL AND c.created_date_utc IS NOT NULL)"""
SHIP_LAG_BY_CENTER_SQL = _with(_CLEAN, _LAGS) + """, ranked AS (
  SELECT dc, lag_hours, row_number() OVER (PARTITION BY dc ORDER BY lag_hours) AS pos,
         count(*) OVER (PARTITION BY dc) AS n FROM lags)
SELECT dc, any_value(n) AS shipments,
  max(lag_hours) FILTER (WHERE pos = (n + 1) // 2) AS p50_lag_hours,
  max(lag_hours) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90_lag_hours
FROM ranked GROUP BY dc"""
MULTI_CENTER_ORDERS_SQL = _with(_CLEAN) + """SELECT order_id, list_sort(list(DISTINCT dc)) AS centers,
  count(*) AS shipment_rows
FROM clean WHERE order_id IS NOT NULL AND dc IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT dc) >= 2"""
HEAVIEST_ORDERS_SQL = _with(_CLEAN) + """SELECT CAST(row_number() OVER (ORDER BY shipment_rows DESC, order_id) AS INTEGER) AS rank,
  order_id, shipment_rows, tracking_number_count FROM (
  SELECT order_id, count(*) AS shipment_rows, count(tracking_number) AS tracking_number_count
  FROM clean WHERE order_id IS NOT NULL GROUP BY order_id)
ORDER BY shipment_rows DESC, order_id LIMIT 20"""
SHARED_TRACKING_NUMBERS_SQL = """SELECT tracking_number, count(DISTINCT order_id) AS order_count,
  list_sort(list(DISTINCT order_id)) AS order_ids
FROM fulfillments WHERE tracking_number IS NOT NULL AND tracking_number <> '' AND order_id IS NOT NULL
GROUP BY tracking_number HAVING count(DISTINCT order_id) >= 2"""

# -- alert-set summaries ---------------------------------------------------------------------
CENTER_UNSHIPPED_BACKLOG_SQL = _with(_RUN_DAY, _CLEAN, _JOINED) + f""", flagged AS (
  SELECT order_id FROM joined AS cmp, params WHERE order_id IS NOT NULL AND {_UNSHIPPED})
SELECT dc, count(*) AS pending_rows, count(DISTINCT order_id) AS orders
FROM clean WHERE order_id IN (SELECT order_id FROM flagged) GROUP BY dc"""
CUSTOMER_NOTICE_RECIPIENTS_SQL = (
    "SELECT DISTINCT order_id, buyer_email_address, tracking_number_list, tracking_number_count "
    f"FROM ({ADDITIONAL_PACKAGES_SQL})"
)
_RULE_NAMES = "rules AS (SELECT unnest([" + ", ".join(f"'{n}'" for n in DAILY_RULE_PREDICATES) + "]) AS rule)"
_WITH_MATCHES = _PIPELINE.rstrip("\n") + ",\n" + _MATCHES + ",\n" + _RULE_NAMES + "\n"
ALERT_COUNTS_BY_RULE_SQL = _WITH_MATCHES + """SELECT r.rule, count(m.rule) AS matched_rows,
  count(DISTINCT m.order_id) AS distinct_orders
FROM rules r LEFT JOIN matches m ON m.rule = r.rule GROUP BY r.rule"""
ALERT_VALUE_BY_RULE_SQL = _WITH_MATCHES + """SELECT r.rule,
  CAST(coalesce(sum(m.total_price), 0) AS DECIMAL(20, 2)) AS total_value,
  count(m.total_price) AS priced_rows
FROM rules r LEFT JOIN matches m ON m.rule = r.rule GROUP BY r.rule"""
RULE_OVERLAP_ORDERS_SQL = _WITH_MATCHES + """SELECT order_id, list_sort(list(DISTINCT rule)) AS rules,
  CAST(count(DISTINCT rule) AS INTEGER) AS rule_count
FROM matches GROUP BY order_id HAVING count(DISTINCT rule) >= 2"""

# -- snapshot lifecycle and whole runs ---------------------------------------------------
SNAPSHOT_BOOTSTRAP_SQL = ORDER_ROLLUP_SQL
SNAPSHOT_COMMIT_SQL = ORDER_ROLLUP_SQL
LATEST_SNAPSHOT_SQL = (
    "SELECT order_id, tracking_number_count, tracking_number_list, "
    "external_fulfillment_status_list FROM order_snapshot"
)

_COLLAPSED = """collapsed AS (
  SELECT order_id, created_date_utc_min, tracking_number_count, external_fulfillment_status_list
  FROM joined)"""
_SHIPMENT_ONLY_CMP = """cmp AS (
  SELECT c.*, s.tracking_number_count AS tracking_number_count_existing,
         s.external_fulfillment_status_list AS external_fulfillment_status_list_existing
  FROM collapsed c LEFT JOIN order_snapshot s ON c.order_id = s.order_id)"""
SHIPMENT_ONLY_ALERT_RUN_SQL = _with(_RUN_DAY, _CLEAN, _JOINED, _COLLAPSED, _SHIPMENT_ONLY_CMP) + (
    f"SELECT DISTINCT rule, order_id FROM (\n"
    f"  SELECT 'multitracks' AS rule, order_id FROM cmp, params WHERE {_MULTITRACKS}\n"
    f"  UNION ALL SELECT 'unshipped_warning', order_id FROM cmp, params WHERE {_UNSHIPPED}\n"
    f"  UNION ALL SELECT 'fail_warning', order_id FROM cmp, params WHERE {_NEWLY_FAILED})"
)

# -- rules replayed over run days (brute force: one roll-up per day) --------------------------
UNSHIPPED_WEEK_CALENDAR_SQL = _with(_RUN_DAY, _CLEAN) + """, days AS (
  SELECT CAST(unnest(generate_series(as_of - 6, as_of, INTERVAL 1 DAY)) AS DATE) AS as_of FROM params),
activity AS (
  SELECT order_id, CAST(min(created_date_utc) AS DATE) AS created_date_utc_min,
         count(tracking_number) AS tracking_number_count FROM clean GROUP BY order_id)
SELECT DISTINCT d.as_of, a.order_id FROM days d, activity a
WHERE a.tracking_number_count = 0 AND a.created_date_utc_min >= d.as_of - 30
  AND a.created_date_utc_min <= d.as_of - (2 + CASE isodow(d.as_of) WHEN 1 THEN 2 WHEN 2 THEN 3
      WHEN 3 THEN 0 WHEN 4 THEN 0 WHEN 5 THEN 0 END)"""

ALERT_BACKFILL_REPLAY_SQL = _with(_RUN_DAY, _CLEAN) + """, days AS (
  SELECT CAST(unnest(generate_series(as_of - 29, as_of, INTERVAL 1 DAY)) AS DATE) AS as_of FROM params),
state AS (
  SELECT d.as_of, c.order_id, count(c.tracking_number) AS n,
         CAST(min(c.created_date_utc) AS DATE) AS first_day,
         bool_or(coalesce(contains(lower(c.external_fulfillment_status), 'fail'), false)) AS failed
  FROM (SELECT as_of FROM days UNION SELECT min(as_of) - 1 FROM days) d
  JOIN clean c ON c.updated_date_utc < CAST(d.as_of AS TIMESTAMP) AND c.order_id IS NOT NULL
  GROUP BY d.as_of, c.order_id)
SELECT DISTINCT * FROM (
  SELECT cur.as_of, 'multitracks' AS rule, cur.order_id
  FROM days JOIN state cur ON cur.as_of = days.as_of
  JOIN state prev ON prev.order_id = cur.order_id AND prev.as_of = cur.as_of - 1
  WHERE prev.n >= 1 AND cur.n > prev.n AND cur.first_day >= cur.as_of - 30
  UNION ALL
  SELECT cur.as_of, 'fail_warning', cur.order_id
  FROM days JOIN state cur ON cur.as_of = days.as_of
  JOIN state prev ON prev.order_id = cur.order_id AND prev.as_of = cur.as_of - 1
  WHERE cur.failed AND NOT prev.failed AND cur.first_day >= cur.as_of - 2)"""

UNSHIPPED_GRACE_BACKTEST_SQL = _with(_RUN_DAY, _CLEAN) + """, days AS (
  SELECT CAST(unnest(generate_series((SELECT CAST(min(created_date_utc) AS DATE) FROM fulfillments), as_of, INTERVAL 1 DAY)) AS DATE) AS d
  FROM params),
state AS (
  SELECT d, order_id, count(tracking_number) AS n, CAST(min(created_date_utc) AS DATE) AS first_day
  FROM days JOIN clean ON updated_date_utc < CAST(d AS TIMESTAMP) AND order_id IS NOT NULL GROUP BY ALL),
periods AS (SELECT CAST(unnest(range(8)) AS INTEGER) AS shipwarning_days),
warned AS (
  SELECT shipwarning_days, order_id, min(d) AS warned_on FROM periods, state
  WHERE n = 0 AND first_day >= d - 30 AND first_day <= d - (shipwarning_days + CASE isodow(d)
    WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 3 THEN 0 WHEN 4 THEN 0 WHEN 5 THEN 0 END)
  GROUP BY ALL),
shipped AS (
  SELECT shipwarning_days, order_id, min(d) - warned_on AS days
  FROM warned JOIN state USING (order_id) WHERE d > warned_on AND n > 0 GROUP BY shipwarning_days, order_id, warned_on)
SELECT shipwarning_days, count(warned.order_id) AS warned_orders, count(shipped.order_id) AS later_shipped,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days_to_ship
FROM periods LEFT JOIN warned USING (shipwarning_days) LEFT JOIN shipped USING (shipwarning_days, order_id)
GROUP BY shipwarning_days"""

# -- streaming jobs (their final tables) --------------------------------------------------------
STREAM_ORDER_ROLLUP_SQL = ORDER_ROLLUP_SQL
STREAM_DEDUP_FULFILLMENTS_SQL = FULFILLMENT_EXACT_DEDUP_SQL
STREAM_FIRST_FAILURE_SQL = _with(_CLEAN) + """SELECT order_id, min(created_date_utc) AS first_fail_created,
  count(*) AS fail_rows FROM clean
WHERE order_id IS NOT NULL AND contains(lower(external_fulfillment_status), 'fail') GROUP BY order_id"""
STREAM_HOURLY_CARRIER_COUNTS_SQL = """SELECT date_trunc('hour', created_date_utc) AS window_start,
  shipping_carrier, count(*) AS shipments FROM fulfillments
WHERE created_date_utc IS NOT NULL GROUP BY ALL"""
STREAM_WATCHED_CENTER_ALERTS_SQL = _with(_CLEAN) + """SELECT order_id,
  min(created_date_utc) AS first_seen_created FROM clean
WHERE order_id IS NOT NULL AND dc = 'SOSS inFlow' GROUP BY order_id"""
STREAM_ADDRESS_ALERTS_SQL = f"""SELECT * FROM ({FULFILLMENT_ALERT_RUN_SQL})
WHERE rule IN ('international_warning', 'po_box_warning') AND order_id IS NOT NULL"""

TRACKING_LINK_CLUSTERS_SQL = """WITH RECURSIVE pairs AS (
  SELECT DISTINCT tracking_number, order_id FROM fulfillments
  WHERE order_id IS NOT NULL AND tracking_number IS NOT NULL AND tracking_number <> ''),
shared AS (
  SELECT * FROM pairs WHERE tracking_number IN (
    SELECT tracking_number FROM pairs GROUP BY tracking_number HAVING count(*) >= 2)),
links AS (
  SELECT DISTINCT a.order_id AS src, b.order_id AS dst FROM shared a JOIN shared b USING (tracking_number)),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
SELECT src AS order_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src"""

LATE_SHIPMENT_RECORDS_SQL = _with(_CLEAN) + """, times AS (
  SELECT id, min(created_date_utc) AS ordered_at FROM shop_orders
  WHERE id IS NOT NULL AND created_date_utc IS NOT NULL GROUP BY id),
late AS (
  SELECT c.order_id, t.ordered_at, c.created_date_utc,
         (epoch_us(c.created_date_utc) - epoch_us(t.ordered_at)) / 86400000000.0 AS days_after_order,
         c.dc, c.tracking_number
  FROM clean c JOIN times t ON c.order_id = t.id WHERE c.created_date_utc IS NOT NULL)
SELECT * FROM late WHERE days_after_order >= 20"""
CARRIER_NAME_SPELLINGS_SQL = """SELECT shipping_carrier, count(*) AS shipment_rows,
  upper(trim(shipping_carrier, ' ')) AS carrier FROM fulfillments GROUP BY shipping_carrier"""
BUYER_CONCENTRATION_SQL = """SELECT buyer_user_id, count(DISTINCT id) AS orders, count(*) AS order_rows,
  CAST(coalesce(sum(total_price), 0) AS DECIMAL(20, 2)) AS total_value
FROM shop_orders GROUP BY buyer_user_id"""

# -- follow-up -------------------------------------------------------------------------------
_STAFF_RULES = {name: rule for name, rule in DAILY_RULE_PREDICATES.items() if name != "multitracks"}
_SAVED = """last_run AS (
  SELECT as_of AS this_run, as_of - CASE isodow(as_of) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS as_of FROM params),
saved AS (SELECT s.*, o.* FROM order_snapshot s LEFT JOIN clean_orders o ON s.order_id = o.id)"""


def _staff_pairs(source: str, days: str) -> str:
    return "\n  UNION ".join(
        f"SELECT '{name}' AS rule, order_id FROM {source}, {days} WHERE {rule}" for name, rule in _STAFF_RULES.items()
    )


STAFF_ALERT_FOLLOWUP_SQL = _PIPELINE.rstrip("\n") + f""",
{_SAVED},
now_open AS ({_staff_pairs('cmp', 'params')}),
then_open AS ({_staff_pairs('saved', 'last_run')})
SELECT coalesce(n.rule, t.rule) AS rule, coalesce(n.order_id, t.order_id) AS order_id,
       CASE WHEN t.rule IS NULL THEN 'new' WHEN n.rule IS NULL THEN 'ended' ELSE 'open' END AS state
FROM now_open n FULL JOIN then_open t ON n.rule = t.rule AND n.order_id IS NOT DISTINCT FROM t.order_id
WHERE coalesce(n.rule, t.rule) <> 'unshipped_warning' OR (SELECT isodow(as_of) FROM params) < 6"""


def _numbers(column: str) -> str:
    return f"list_filter(list_transform(string_split(coalesce({column}, ''), ','), lambda x: trim(x, ' ')), lambda x: x <> '')"


PACKAGE_NOTICE_OUTBOX_SQL = _PIPELINE.rstrip("\n") + f""",
numbers AS (
  SELECT order_id, lower(trim(buyer_email_address, ' ')) AS email,
         unnest({_numbers('tracking_number_list')}) AS number, {_numbers('tracking_number_list_existing')} AS saved
  FROM cmp, params WHERE {_MULTITRACKS})
SELECT order_id, email, list(DISTINCT number ORDER BY number) AS new_tracking_numbers
FROM numbers WHERE email <> '' AND NOT list_contains(saved, number) GROUP BY order_id, email"""


def _load_counts(feed: str, table: str, schema: StructType) -> str:
    """One row for each column of a feed that arrives in its declared types, so nothing is unreadable."""
    def blank(field: StructField) -> str:
        return f"trim({field.name}, ' ') = ''" if isinstance(field.dataType, StringType) else "false"

    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{f.name}' AS column_name, count(*) AS row_count, count(*) - count({f.name}) AS null_values, "
        f"CAST(0 AS BIGINT) AS unreadable_values, count(*) FILTER (WHERE {blank(f)}) AS blank_values FROM {table}"
        for f in schema.fields
    )


FEED_LOAD_REPORT_SQL = (
    _load_counts("fulfillments", "fulfillments", FULFILLMENTS) + " UNION ALL " + _load_counts("shop_orders", "shop_orders", ORDERS)
)

ORDER_STATUS_RECONCILIATION_SQL = _with(_CLEAN) + """, counts AS (
  SELECT order_id, count(tracking_number) AS n FROM clean GROUP BY order_id),
claims AS (
  SELECT id, list_sort(list(DISTINCT lower(trim(shipping_status, ' '))) FILTER (WHERE shipping_status IS NOT NULL)) AS claims
  FROM shop_orders WHERE id IS NOT NULL GROUP BY id),
judged AS (
  SELECT id, coalesce(n, 0) AS tracking_number_count,
    CASE WHEN coalesce(n, 0) = 0 AND len(claims) > 0 AND len(list_filter(claims, lambda c: c NOT IN ('shipped', 'partiallyshipped'))) = 0
         THEN 'shipped_without_tracking'
         WHEN n >= 1 AND claims = ['unshipped'] THEN 'tracked_but_unshipped' END AS finding
  FROM claims LEFT JOIN counts ON id = order_id)
SELECT id, finding, tracking_number_count FROM judged WHERE finding IS NOT NULL"""

PARCEL_REGISTER_SQL = _with(_CLEAN) + """, named AS (
  SELECT *, trim(unnest(string_split(tracking_number, ',')), ' ') AS parcel_number FROM clean)
SELECT parcel_number,
  coalesce(list_sort(list(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL)), []) AS order_ids,
  coalesce(list_sort(list(DISTINCT upper(trim(shipping_carrier, ' '))) FILTER (WHERE trim(shipping_carrier, ' ') <> '')), []) AS carriers,
  min(created_date_utc) AS first_seen, max(updated_date_utc) AS last_update,
  first(delivery_status ORDER BY updated_date_utc DESC NULLS LAST, delivery_status) AS delivery_status
FROM named WHERE parcel_number <> '' GROUP BY parcel_number"""
