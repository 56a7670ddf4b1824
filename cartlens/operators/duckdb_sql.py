"""The same reports stated as plain SQL for DuckDB, over views named after the
tables (behavior_log, log_lines, landing_files).

They restate each result independently of the Spark code and serve as its
test: money is summed as DECIMAL(20,6) amounts, ratios use exact integer
half-up rounding, and cleaning applies the strict time layout.
"""

# Cleaned behaviour log: strict time, required fields present, paid amounts.
CLEAN_CTE = r"""
WITH clean AS (
  SELECT event_time, user_id, item_id, category, behavior, province, price, quantity,
         try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS event_ts,
         CAST(substr(event_time, 1, 10) AS DATE) AS event_date,
         CAST(substr(event_time, 12, 2) AS INTEGER) AS event_hour,
         CASE WHEN behavior = 'buy'
              THEN CASE WHEN isnan(price) THEN NULL ELSE price * quantity END
              ELSE 0.0 END AS pay_amount,
         CASE WHEN behavior = 'buy' THEN TRY_CAST(price AS DECIMAL(20,6)) * quantity
              ELSE 0 END AS amount
  FROM behavior_log
  WHERE regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND user_id <> '' AND item_id <> '' AND category <> ''
    AND behavior <> '' AND province <> ''
)
"""

CLEAN_LOG_SQL = CLEAN_CTE + """
SELECT event_time, user_id, item_id, category, behavior, province, price, quantity,
       CAST(event_ts AS TIMESTAMP) AS event_ts, event_date, event_hour, pay_amount
FROM clean
"""

FILTER_PURCHASES_SQL = CLEAN_LOG_SQL + " WHERE behavior = 'buy'"

DECODE_BEHAVIOR_SQL = CLEAN_CTE + """
SELECT behavior,
       CASE behavior WHEN 'pv' THEN '浏览' WHEN 'fav' THEN '收藏'
                     WHEN 'cart' THEN '加购' WHEN 'buy' THEN '购买' END AS behavior_name
FROM clean
"""

_STRICT_TS = r"""CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
     THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END"""

PARSE_TIME_STRICT_SQL = f"SELECT event_time, {_STRICT_TS} AS event_ts FROM behavior_log"

DERIVE_DATE_SQL = f"SELECT event_time, CAST({_STRICT_TS} AS DATE) AS event_date FROM behavior_log"

DERIVE_HOUR_SQL = (
    f"SELECT event_time, CAST(hour({_STRICT_TS}) AS INTEGER) AS event_hour FROM behavior_log"
)

DERIVE_PAY_AMOUNT_SQL = """
SELECT behavior, price, quantity,
       CASE WHEN behavior = 'buy'
            THEN CASE WHEN isnan(price) THEN NULL ELSE price * quantity END
            ELSE 0.0 END AS pay_amount
FROM behavior_log
"""

DROP_INCOMPLETE_SQL = f"""
SELECT event_time, user_id, item_id, category, behavior, province, price, quantity,
       {_STRICT_TS} AS event_ts
FROM behavior_log
WHERE {_STRICT_TS} IS NOT NULL
  AND user_id <> '' AND item_id <> '' AND category <> ''
  AND behavior <> '' AND province <> ''
"""

# Measures shared by the reports.
_EVENTS = "CAST(count(*) AS BIGINT)"
_PV = "CAST(count_if(behavior = 'pv') AS BIGINT)"
_ORDERS = "CAST(count_if(behavior = 'buy') AS BIGINT)"
_UV = "CAST(count(DISTINCT user_id) AS BIGINT)"
_SALES = "CAST(sum(CASE WHEN behavior = 'buy' THEN quantity ELSE 0 END) AS BIGINT)"
_GMV = "CAST(round(sum(amount), 2) AS DOUBLE)"


def _rate(n: str, d: str, scale: int = 10000) -> str:
    """Exact half-up ratio n / d to log10(scale) places; NULL when d is not positive."""
    return (
        f"CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * {scale} * abs({n}) + {d}) "
        f"// (2 * {d})) AS DOUBLE) / {scale} END"
    )


REPORT_OVERALL_SQL = CLEAN_CTE + f"""
SELECT total_events, pv, uv, buy_events, sales_volume, gmv,
       {_rate('buy_events', 'pv')} AS buy_conversion_rate
FROM (SELECT {_EVENTS} AS total_events, {_PV} AS pv, {_UV} AS uv, {_ORDERS} AS buy_events,
             {_SALES} AS sales_volume, {_GMV} AS gmv FROM clean)
"""

REPORT_DAILY_SQL = CLEAN_CTE + f"""
SELECT event_date, {_EVENTS} AS events, {_PV} AS pv, {_UV} AS uv, {_ORDERS} AS orders,
       {_GMV} AS gmv
FROM clean GROUP BY event_date ORDER BY event_date
"""

REPORT_CATEGORY_SQL = CLEAN_CTE + f"""
SELECT category, pv, uv, sales_volume, gmv,
       {_rate('sales_volume', 'pv')} AS category_conversion_rate
FROM (SELECT category, {_PV} AS pv, {_UV} AS uv, {_SALES} AS sales_volume, {_GMV} AS gmv
      FROM clean GROUP BY category)
ORDER BY gmv DESC NULLS LAST, pv DESC, category
"""

REPORT_PROVINCE_SQL = CLEAN_CTE + f"""
SELECT province, {_UV} AS uv, {_PV} AS pv, {_ORDERS} AS orders, {_GMV} AS gmv
FROM clean GROUP BY province ORDER BY gmv DESC NULLS LAST, province
"""

REPORT_HOURLY_SQL = CLEAN_CTE + f"""
SELECT event_hour, {_PV} AS pv, {_ORDERS} AS orders, {_GMV} AS gmv
FROM clean GROUP BY event_hour ORDER BY event_hour
"""

_ITEM_SALES = CLEAN_CTE + f""", item_sales AS (
  SELECT item_id, category, CAST(sum(quantity) AS BIGINT) AS sales_volume, {_GMV} AS gmv
  FROM clean WHERE behavior = 'buy' GROUP BY item_id, category
)
"""

REPORT_TOP_ITEMS_SQL = _ITEM_SALES + """
SELECT item_id, category, sales_volume, gmv FROM item_sales
ORDER BY gmv DESC NULLS LAST, sales_volume DESC NULLS LAST, item_id, category
LIMIT 10
"""

_LABEL = (
    "CASE behavior WHEN 'pv' THEN '浏览' WHEN 'fav' THEN '收藏' "
    "WHEN 'cart' THEN '加购' WHEN 'buy' THEN '购买' END"
)

_BEHAVIOR_COUNTS = CLEAN_CTE + f""", counts AS (
  SELECT behavior, {_LABEL} AS behavior_name, {_EVENTS} AS behavior_count
  FROM clean WHERE behavior IN ('pv', 'fav', 'cart', 'buy') GROUP BY behavior
)
"""

REPORT_BEHAVIOR_SQL = _BEHAVIOR_COUNTS + """
SELECT behavior_name, behavior_count FROM counts ORDER BY behavior_count DESC, behavior
"""

REPORT_DAILY_CATEGORY_SQL = CLEAN_CTE + f"""
SELECT event_date, category, {_EVENTS} AS events, {_PV} AS pv, {_UV} AS uv,
       {_ORDERS} AS orders, {_SALES} AS sales_volume, {_GMV} AS gmv
FROM clean GROUP BY event_date, category
ORDER BY event_date, gmv DESC NULLS LAST, category
"""

REPORT_DAILY_PROVINCE_SQL = CLEAN_CTE + f"""
SELECT event_date, province, {_UV} AS uv, {_PV} AS pv, {_ORDERS} AS orders, {_GMV} AS gmv
FROM clean GROUP BY event_date, province
ORDER BY event_date, gmv DESC NULLS LAST, province
"""

REPORT_PROVINCE_CATEGORY_SQL = CLEAN_CTE + f"""
SELECT province, category, {_UV} AS uv, {_PV} AS pv, {_ORDERS} AS orders,
       {_SALES} AS sales_volume, {_GMV} AS gmv
FROM clean GROUP BY province, category
ORDER BY province, gmv DESC NULLS LAST, category
"""

REPORT_DAY_HOUR_SQL = CLEAN_CTE + f"""
SELECT event_date, event_hour, {_EVENTS} AS events, {_PV} AS pv, {_ORDERS} AS orders,
       {_GMV} AS gmv
FROM clean GROUP BY event_date, event_hour ORDER BY event_date, event_hour
"""

_GS_MEASURES = (
    f"{_EVENTS} AS events, {_PV} AS pv, {_UV} AS uv, {_ORDERS} AS orders, "
    f"{_SALES} AS sales_volume, {_GMV} AS gmv"
)

REPORTS_GROUPING_SETS_SQL = CLEAN_CTE + f"""
SELECT 'overall' AS grain, CAST(NULL AS DATE) AS event_date, CAST(NULL AS VARCHAR) AS category,
       CAST(NULL AS VARCHAR) AS province, CAST(NULL AS INTEGER) AS event_hour, {_GS_MEASURES}
FROM clean
UNION ALL
SELECT 'daily', event_date, NULL, NULL, NULL, {_GS_MEASURES} FROM clean GROUP BY event_date
UNION ALL
SELECT 'category', NULL, category, NULL, NULL, {_GS_MEASURES} FROM clean GROUP BY category
UNION ALL
SELECT 'province', NULL, NULL, province, NULL, {_GS_MEASURES} FROM clean GROUP BY province
UNION ALL
SELECT 'hourly', NULL, NULL, NULL, event_hour, {_GS_MEASURES} FROM clean GROUP BY event_hour
"""

_WHOLE = "CAST(CAST(round_even(gmv, 0) AS BIGINT) AS VARCHAR)"

CHART_DAILY_TREND_SQL = CLEAN_CTE + f"""
SELECT event_date, {_PV} AS pv, {_ORDERS} AS orders, {_GMV} AS gmv
FROM clean GROUP BY event_date ORDER BY event_date
"""

CHART_CATEGORY_GMV_SQL = CLEAN_CTE + f"""
SELECT category, gmv, {_WHOLE} AS gmv_label
FROM (SELECT category, {_GMV} AS gmv FROM clean GROUP BY category)
ORDER BY gmv NULLS FIRST, category
"""

CHART_PROVINCE_TOP_SQL = CLEAN_CTE + f"""
SELECT province, gmv, {_WHOLE} AS gmv_label
FROM (SELECT province, {_GMV} AS gmv FROM clean GROUP BY province)
ORDER BY gmv DESC NULLS LAST, province LIMIT 10
"""

CHART_HOURLY_SQL = CLEAN_CTE + f""", hourly AS (
  SELECT event_hour, {_PV} AS pv, {_ORDERS} AS orders FROM clean GROUP BY event_hour
)
SELECT CAST(h.range AS INTEGER) AS event_hour, CAST(coalesce(pv, 0) AS BIGINT) AS pv,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders
FROM range(24) h LEFT JOIN hourly ON hourly.event_hour = h.range
ORDER BY event_hour
"""

CHART_TOP_ITEMS_SQL = _ITEM_SALES + f"""
SELECT item_id || '（' || category || '）' AS item_label, gmv, {_WHOLE} AS gmv_label
FROM (SELECT * FROM item_sales
      ORDER BY gmv DESC NULLS LAST, sales_volume DESC NULLS LAST, item_id, category LIMIT 10)
ORDER BY gmv NULLS FIRST, item_id, category
"""

CHART_BEHAVIOR_SHARE_SQL = _BEHAVIOR_COUNTS + """
SELECT behavior_name, behavior_count,
       behavior_count * 100.0 / sum(behavior_count) OVER () AS share_pct,
       CAST(((2000 * behavior_count + t) // (2 * t)) // 10 AS VARCHAR) || '.' ||
       CAST(((2000 * behavior_count + t) // (2 * t)) % 10 AS VARCHAR) || '%' AS share_label
FROM (SELECT *, sum(behavior_count) OVER () AS t FROM counts)
ORDER BY behavior_count DESC, behavior
"""

TOP_ITEMS_PER_CATEGORY_SQL = _ITEM_SALES + """
SELECT category, item_rank, item_id, sales_volume, gmv FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category
        ORDER BY gmv DESC NULLS LAST, sales_volume DESC NULLS LAST, item_id) AS INTEGER) AS item_rank
  FROM item_sales)
WHERE item_rank <= 10
"""

CATEGORY_FUNNEL_SQL = CLEAN_CTE + f"""
SELECT category, pv_events, fav_events, cart_events, buy_events,
       pv_users, fav_users, cart_users, buy_users,
       {_rate('buy_users', 'pv_users')} AS view_to_buy_rate
FROM (SELECT category,
        CAST(count_if(behavior = 'pv') AS BIGINT) AS pv_events,
        CAST(count_if(behavior = 'fav') AS BIGINT) AS fav_events,
        CAST(count_if(behavior = 'cart') AS BIGINT) AS cart_events,
        CAST(count_if(behavior = 'buy') AS BIGINT) AS buy_events,
        CAST(count(DISTINCT CASE WHEN behavior = 'pv' THEN user_id END) AS BIGINT) AS pv_users,
        CAST(count(DISTINCT CASE WHEN behavior = 'fav' THEN user_id END) AS BIGINT) AS fav_users,
        CAST(count(DISTINCT CASE WHEN behavior = 'cart' THEN user_id END) AS BIGINT) AS cart_users,
        CAST(count(DISTINCT CASE WHEN behavior = 'buy' THEN user_id END) AS BIGINT) AS buy_users
      FROM clean GROUP BY category)
"""

USER_BEHAVIOR_SUMMARY_SQL = CLEAN_CTE + f"""
SELECT user_id, {_EVENTS} AS events, {_PV} AS pv,
       CAST(count_if(behavior = 'fav') AS BIGINT) AS fav,
       CAST(count_if(behavior = 'cart') AS BIGINT) AS cart,
       {_ORDERS} AS buy, {_SALES} AS sales_volume, {_GMV} AS gmv,
       CAST(min(event_ts) AS TIMESTAMP) AS first_event_ts,
       CAST(max(event_ts) AS TIMESTAMP) AS last_event_ts,
       CAST(count(DISTINCT event_date) AS BIGINT) AS active_days
FROM clean GROUP BY user_id
"""

ITEM_CATEGORY_CONFLICTS_SQL = CLEAN_CTE + """
SELECT item_id, CAST(count(DISTINCT category) AS BIGINT) AS category_count,
       list_sort(list_distinct(list(category))) AS categories,
       CAST(count(*) AS BIGINT) AS event_count
FROM clean GROUP BY item_id HAVING count(DISTINCT category) >= 2
"""

UNKNOWN_BEHAVIOR_CODES_SQL = CLEAN_CTE + f"""
SELECT behavior, {_EVENTS} AS event_count, {_UV} AS user_count
FROM clean WHERE behavior NOT IN ('pv', 'fav', 'cart', 'buy')
GROUP BY behavior ORDER BY event_count DESC, behavior
"""

DUPLICATE_EVENT_AUDIT_SQL = """
SELECT event_time, user_id, item_id, category, behavior, province, price, quantity,
       CAST(count(*) AS BIGINT) AS copies
FROM behavior_log
GROUP BY ALL HAVING count(*) >= 2
"""

LOG_QUALITY_SUMMARY_SQL = f"""
WITH cells AS (
  SELECT 1 AS pos, 'event_time' AS column_name, event_time AS value,
         event_time IS NULL OR event_time = '' AS missing,
         ({_STRICT_TS}) IS NULL AS bad FROM behavior_log
  UNION ALL SELECT 2, 'user_id', user_id, user_id IS NULL OR user_id = '', false FROM behavior_log
  UNION ALL SELECT 3, 'item_id', item_id, item_id IS NULL OR item_id = '', false FROM behavior_log
  UNION ALL SELECT 4, 'category', category, category IS NULL OR category = '', false FROM behavior_log
  UNION ALL SELECT 5, 'behavior', behavior, behavior IS NULL OR behavior = '',
         behavior NOT IN ('pv', 'fav', 'cart', 'buy') FROM behavior_log
  UNION ALL SELECT 6, 'province', province, province IS NULL OR province = '', false FROM behavior_log
  UNION ALL SELECT 7, 'price', CAST(price AS VARCHAR), price IS NULL OR isnan(price), price < 0
         FROM behavior_log
  UNION ALL SELECT 8, 'quantity', CAST(quantity AS VARCHAR), quantity IS NULL, quantity <= 0
         FROM behavior_log
)
SELECT column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(missing) AS BIGINT) AS missing,
       CAST(count_if(NOT missing AND bad) AS BIGINT) AS invalid,
       CAST(count(DISTINCT CASE WHEN NOT missing THEN value END) AS BIGINT) AS distinct_values
FROM cells GROUP BY pos, column_name ORDER BY pos
"""

HOURLY_WINDOWS_SQL = CLEAN_CTE + f"""
SELECT CAST(date_trunc('hour', event_ts) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       {_EVENTS} AS events, {_PV} AS pv, {_ORDERS} AS orders, {_GMV} AS gmv
FROM clean GROUP BY date_trunc('hour', event_ts) ORDER BY window_start
"""

RECONCILE_DELIVERIES_SQL = """
WITH manifest AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS deliveries, min(landed_at) AS first_landed_at,
         arg_min(declared_rows, batch_id) AS declared_rows
  FROM landing_files GROUP BY file_name
), actual AS (
  SELECT file_name, CAST(count_if(line_no <> 1) AS BIGINT) AS actual_rows
  FROM log_lines GROUP BY file_name
)
SELECT m.file_name, deliveries, first_landed_at, declared_rows, actual_rows,
       CASE WHEN actual_rows IS NULL THEN 'missing'
            WHEN declared_rows IS NULL THEN 'unknown'
            WHEN declared_rows <> actual_rows THEN 'mismatch'
            ELSE 'ok' END AS status
FROM manifest m LEFT JOIN actual a ON a.file_name = m.file_name
ORDER BY m.file_name
"""

# Lenient time layouts: year first, dashes or slashes, optional T or space time,
# optional seconds and fraction, unpadded month, day and hour.
_FLEX_RE = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?$"

_FLEX_CTE = f"""
WITH parts AS (
  SELECT *,
         regexp_full_match(trim(event_time), '{_FLEX_RE}') AS ok,
         regexp_extract(trim(event_time), '{_FLEX_RE}', ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS g
  FROM behavior_log
), flex AS (
  SELECT *,
         CASE WHEN ok
               AND CAST(coalesce(nullif(g.h, ''), '0') AS INTEGER) < 24
               AND CAST(coalesce(nullif(g.mi, ''), '0') AS INTEGER) < 60
               AND CAST(coalesce(nullif(g.s, ''), '0') AS INTEGER) < 60
              THEN try(make_timestamp(
                     CAST(g.y AS BIGINT), CAST(g.mo AS BIGINT), CAST(g.d AS BIGINT),
                     CAST(coalesce(nullif(g.h, ''), '0') AS BIGINT),
                     CAST(coalesce(nullif(g.mi, ''), '0') AS BIGINT),
                     CAST(CAST(coalesce(nullif(g.s, ''), '0') || coalesce(substr(g.f, 1, 7), '')
                          AS DECIMAL(16,6)) AS DOUBLE)))
         END AS flex_ts
  FROM parts
)
"""

PARSE_TIME_FLEXIBLE_SQL = _FLEX_CTE + "SELECT event_time, flex_ts AS event_ts FROM flex"

ENRICH_LOG_SQL = _FLEX_CTE + """
SELECT event_time, user_id, item_id, category, behavior, province, price, quantity,
       flex_ts AS event_ts, CAST(flex_ts AS DATE) AS event_date,
       CAST(hour(flex_ts) AS INTEGER) AS event_hour,
       CASE WHEN behavior = 'buy'
            THEN CASE WHEN isnan(price) THEN NULL ELSE price * quantity END
            ELSE 0.0 END AS pay_amount
FROM flex
"""
