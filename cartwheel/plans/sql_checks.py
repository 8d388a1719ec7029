"""Independent SQL statements of what some jobs return, for cross-checking.

Each constant is plain SQL over the four exports registered as views named
``bookings``, ``click_stream``, ``product_catalog`` and ``shop_customers``
(written for DuckDB). They restate the cleaning rules directly - lower-case
ids, exact copies once, ids with differing copies dropped - so a test can
compare a Spark job with a second implementation that shares no code.
Money comes out as DOUBLE and means are rounded half away from zero with
integer arithmetic.
"""

CLEAN_BOOKINGS_CTE = """
b AS (SELECT * REPLACE (lower(booking_id) AS booking_id, lower(session_id) AS session_id) FROM bookings),
bd AS (SELECT DISTINCT * FROM b),
bk AS (SELECT booking_id FROM bd GROUP BY booking_id HAVING count(*) = 1),
cb AS (SELECT bd.* FROM bd JOIN bk USING (booking_id))
"""

CLEAN_CLICKS_CTE = """
c AS (SELECT * REPLACE (lower(event_id) AS event_id, lower(session_id) AS session_id) FROM click_stream),
cd AS (SELECT DISTINCT * FROM c),
ck AS (SELECT event_id FROM cd GROUP BY event_id HAVING count(*) = 1),
cc AS (SELECT cd.* FROM cd JOIN ck USING (event_id))
"""


def _half_up(total: str, n: str, places: int) -> str:
    scale = 10 ** places
    return (f"CASE WHEN {n} > 0 THEN sign({total}) * ((2 * {scale} * abs(CAST({total} AS HUGEINT)) + {n}) "
            f"// (2 * {n})) / {scale}.0 END")


DAILY_SALES_ORDER_GRAIN_SQL = f"""
WITH {CLEAN_BOOKINGS_CTE}
SELECT CAST(created_at AS DATE) AS sales_date,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_revenue,
       {_half_up('coalesce(sum(total_amount), 0)', 'count(total_amount)', 2)} AS avg_order_value,
       count(*) FILTER (WHERE payment_status = 'Success') AS successful_payments,
       count(*) FILTER (WHERE payment_status = 'Failed') AS failed_payments
FROM cb WHERE created_at IS NOT NULL
GROUP BY 1
"""

DAILY_TRAFFIC_SOURCE_SQL = f"""
WITH {CLEAN_CLICKS_CTE}
SELECT CAST(event_time AS DATE) AS event_date,
       coalesce(traffic_source, 'Unknown') AS traffic_source,
       count(DISTINCT session_id) AS total_sessions,
       count(*) AS total_events,
       count(DISTINCT event_name) AS unique_events
FROM cc WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""

PAYMENT_METHOD_SUCCESS_SQL = f"""
WITH {CLEAN_BOOKINGS_CTE}
SELECT payment_method,
       count(*) AS orders,
       count(*) FILTER (WHERE payment_status = 'Success') AS successes,
       count(*) FILTER (WHERE payment_status = 'Failed') AS failures,
       CASE WHEN count(*) FILTER (WHERE payment_status IN ('Success', 'Failed')) > 0
            THEN (count(*) FILTER (WHERE payment_status = 'Success'))::DOUBLE
                 / count(*) FILTER (WHERE payment_status IN ('Success', 'Failed')) END AS success_rate
FROM cb
GROUP BY 1
"""

SESSION_FUNNEL_DAILY_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
s AS (
  SELECT session_id, CAST(min(event_time) AS DATE) AS session_date,
         bool_or(event_name IN ('ITEM_DETAIL', 'SEARCH')) AS viewed,
         bool_or(event_name = 'ADD_TO_CART') AS carted,
         bool_or(event_name = 'BOOKING') AS booked
  FROM cc WHERE session_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY 1)
SELECT session_date, count(*) AS sessions,
       count(*) FILTER (WHERE viewed) AS viewed,
       count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE booked) AS booked,
       CASE WHEN count(*) FILTER (WHERE carted) > 0
            THEN (count(*) FILTER (WHERE booked))::DOUBLE / count(*) FILTER (WHERE carted) END
         AS cart_to_booking_rate
FROM s GROUP BY 1
"""

NULL_PROFILE_CLICK_STREAM_SQL = """
WITH k AS (SELECT * FROM click_stream
           WHERE event_time >= TIMESTAMP '2022-06-01' AND event_time < TIMESTAMP '2023-01-01')
SELECT * FROM (
  SELECT 'session_id' AS column_name, count(*) FILTER (WHERE session_id IS NULL) AS null_count FROM k
  UNION ALL SELECT 'event_name', count(*) FILTER (WHERE event_name IS NULL) FROM k
  UNION ALL SELECT 'event_time', count(*) FILTER (WHERE event_time IS NULL) FROM k
  UNION ALL SELECT 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM k
  UNION ALL SELECT 'traffic_source', count(*) FILTER (WHERE traffic_source IS NULL) FROM k
  UNION ALL SELECT 'event_metadata', count(*) FILTER (WHERE event_metadata IS NULL) FROM k)
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {CLEAN_BOOKINGS_CTE},
known AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL),
per AS (
  SELECT customer_id, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
         count(*) AS orders,
         count(*) FILTER (WHERE payment_status = 'Success') AS successful_orders,
         coalesce(sum(total_amount) FILTER (WHERE payment_status = 'Success'), 0) AS spent
  FROM cb WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1)
SELECT per.customer_id, first_order_at, last_order_at, orders, successful_orders,
       CAST(spent AS DOUBLE) AS total_spent,
       {_half_up('spent', 'successful_orders', 2)} AS avg_order_value,
       known.customer_id IS NOT NULL AS known_customer
FROM per LEFT JOIN known USING (customer_id)
"""

DATES_WITH_BOOKINGS_SQL = """
SELECT DISTINCT CAST(created_at AS DATE) AS sales_date FROM bookings WHERE created_at IS NOT NULL
"""

def _key_report(table: str, key_expr: str, key_col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(r.k AS VARCHAR) AS key_value, r.row_count, d.distinct_rows
FROM (SELECT {key_expr} AS k, count(*)::BIGINT AS row_count FROM {table} GROUP BY 1) r
JOIN (SELECT k, count(*)::BIGINT AS distinct_rows
      FROM (SELECT DISTINCT {key_expr} AS k, * EXCLUDE ({key_col}) FROM {table}) GROUP BY 1) d
  ON r.k IS NOT DISTINCT FROM d.k
WHERE r.k IS NULL OR r.row_count > 1"""


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join([
    _key_report("product_catalog", "id", "id"),
    _key_report("shop_customers", "customer_id", "customer_id"),
    _key_report("bookings", "lower(booking_id)", "booking_id"),
    _key_report("click_stream", "lower(event_id)", "event_id"),
])
