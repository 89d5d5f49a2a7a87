"""Independent DuckDB statements of what some jobs return, used to test them.

Each constant is plain SQL over views named after the tables
(``order_records``, ``order_requests``, ``producer_logs``, ...). They are
written from the tables and the contract, not from the Spark code, so a
disagreement points at a bug in one of the two.
"""

# Contract codes of every topic record: one row per record with its sorted
# distinct violation codes (the same rules as orderflow.functions.contract).
JUDGED_RECORDS = r"""
src AS (
  SELECT row_number() OVER () AS rid, topic, "partition", "offset", key, value,
         "timestamp" AS record_time,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM order_records
),
typed AS (
  SELECT *, json_type(j) AS root_t,
         json_type(j, '$.order_id') AS t_oid, json_extract_string(j, '$.order_id') AS s_oid,
         json_type(j, '$.customer_id') AS t_cid,
         json_type(j, '$.items') AS t_items,
         json_type(j, '$.price') AS t_price,
         TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) AS d_price,
         json_type(j, '$.timestamp') AS t_ts,
         TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE) AS d_ts
  FROM src
),
elems AS (
  SELECT rid, e AS x
  FROM typed, unnest(CAST(json_extract(j, '$.items') AS JSON[])) AS u(e)
  WHERE root_t = 'OBJECT' AND t_items = 'ARRAY'
),
elem_t AS (
  SELECT rid, json_type(x) AS t_x,
         json_type(x, '$.product_id') AS t_pid,
         json_type(x, '$.quantity') AS t_q,
         TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE) AS d_q,
         json_type(x, '$.unit_price') AS t_u,
         TRY_CAST(json_extract_string(x, '$.unit_price') AS DOUBLE) AS d_u
  FROM elems
),
item_codes AS (
  SELECT rid, 'item.type' AS code FROM elem_t WHERE t_x IS DISTINCT FROM 'OBJECT'
  UNION ALL SELECT rid, 'item.product_id.required' FROM elem_t WHERE t_x = 'OBJECT' AND t_pid IS NULL
  UNION ALL SELECT rid, 'item.product_id.type' FROM elem_t WHERE t_x = 'OBJECT' AND t_pid <> 'VARCHAR'
  UNION ALL SELECT rid, 'item.quantity.required' FROM elem_t WHERE t_x = 'OBJECT' AND t_q IS NULL
  UNION ALL SELECT rid, 'item.quantity.type' FROM elem_t WHERE t_x = 'OBJECT' AND t_q IS NOT NULL
      AND NOT (t_q IN ('BIGINT', 'UBIGINT') OR (t_q = 'DOUBLE' AND d_q = floor(d_q)))
  UNION ALL SELECT rid, 'item.quantity.minimum' FROM elem_t WHERE t_x = 'OBJECT'
      AND (t_q IN ('BIGINT', 'UBIGINT') OR (t_q = 'DOUBLE' AND d_q = floor(d_q))) AND d_q < 1
  UNION ALL SELECT rid, 'item.unit_price.required' FROM elem_t WHERE t_x = 'OBJECT' AND t_u IS NULL
  UNION ALL SELECT rid, 'item.unit_price.type' FROM elem_t WHERE t_x = 'OBJECT' AND t_u IS NOT NULL
      AND t_u NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT rid, 'item.unit_price.minimum' FROM elem_t WHERE t_x = 'OBJECT'
      AND t_u IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND d_u < 0
),
top_codes AS (
  SELECT rid, 'root.json' AS code FROM typed WHERE j IS NULL
  UNION ALL SELECT rid, 'root.type' FROM typed WHERE root_t <> 'OBJECT'
  UNION ALL SELECT rid, 'order_id.required' FROM typed WHERE root_t = 'OBJECT' AND t_oid IS NULL
  UNION ALL SELECT rid, 'customer_id.required' FROM typed WHERE root_t = 'OBJECT' AND t_cid IS NULL
  UNION ALL SELECT rid, 'items.required' FROM typed WHERE root_t = 'OBJECT' AND t_items IS NULL
  UNION ALL SELECT rid, 'price.required' FROM typed WHERE root_t = 'OBJECT' AND t_price IS NULL
  UNION ALL SELECT rid, 'timestamp.required' FROM typed WHERE root_t = 'OBJECT' AND t_ts IS NULL
  UNION ALL SELECT rid, 'order_id.type' FROM typed WHERE root_t = 'OBJECT' AND t_oid <> 'VARCHAR'
  UNION ALL SELECT rid, 'order_id.pattern' FROM typed WHERE root_t = 'OBJECT' AND t_oid = 'VARCHAR'
      AND NOT regexp_full_match(s_oid, '[A-Z0-9-]+')
  UNION ALL SELECT rid, 'customer_id.type' FROM typed WHERE root_t = 'OBJECT' AND t_cid <> 'VARCHAR'
  UNION ALL SELECT rid, 'items.type' FROM typed WHERE root_t = 'OBJECT' AND t_items <> 'ARRAY'
  UNION ALL SELECT rid, 'items.min_items' FROM typed WHERE root_t = 'OBJECT' AND t_items = 'ARRAY'
      AND json_array_length(j, '$.items') = 0
  UNION ALL SELECT rid, 'price.type' FROM typed WHERE root_t = 'OBJECT' AND t_price IS NOT NULL
      AND t_price NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL SELECT rid, 'price.minimum' FROM typed WHERE root_t = 'OBJECT'
      AND t_price IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND d_price < 0
  UNION ALL SELECT rid, 'price.range' FROM typed WHERE root_t = 'OBJECT'
      AND t_price IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(d_price) >= 1e16
  UNION ALL SELECT rid, 'timestamp.type' FROM typed WHERE root_t = 'OBJECT' AND t_ts IS NOT NULL
      AND NOT (t_ts IN ('BIGINT', 'UBIGINT') OR (t_ts = 'DOUBLE' AND d_ts = floor(d_ts)))
  UNION ALL SELECT rid, 'timestamp.range' FROM typed WHERE root_t = 'OBJECT'
      AND (t_ts IN ('BIGINT', 'UBIGINT') OR (t_ts = 'DOUBLE' AND d_ts = floor(d_ts)))
      AND (d_ts < -62135596800000 OR d_ts > 253402300799999)
  UNION ALL SELECT i.rid, i.code FROM item_codes i JOIN typed t USING (rid)
),
codes AS (
  SELECT rid, list_sort(list_distinct(list(code))) AS violations FROM top_codes GROUP BY rid
),
judged AS (
  SELECT t.*, coalesce(c.violations, []::VARCHAR[]) AS violations,
         c.violations IS NULL AS is_valid
  FROM typed t LEFT JOIN codes c USING (rid)
)
"""

VALIDATE_ORDERS = "WITH " + JUDGED_RECORDS + """
SELECT topic, "partition", "offset", key, violations, is_valid FROM judged
"""

# Curated orders: valid records, one per order id (least timestamp, then value
# text, offset, partition), money as exact decimals.
CURATED_ORDERS = JUDGED_RECORDS + r""",
valid AS (
  SELECT rid, "partition", "offset", value, j,
         json_extract_string(j, '$.order_id') AS order_id,
         CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)::BIGINT AS ts
  FROM judged WHERE is_valid
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY ts, value, "offset", "partition") AS rn
  FROM valid
),
kept AS (SELECT * FROM ranked WHERE rn = 1),
kept_lines AS (
  SELECT k.rid, CAST(round(CAST(json_extract_string(e, '$.quantity') AS DOUBLE)) AS BIGINT) AS q,
         CAST(json_extract_string(e, '$.unit_price') AS DECIMAL(18, 2)) AS u
  FROM kept k, unnest(CAST(json_extract(k.j, '$.items') AS JSON[])) AS x(e)
),
line_totals AS (
  SELECT rid, count(*) AS item_count, sum(q) AS total_quantity,
         CAST(sum(q * u) AS DECIMAL(38, 2)) AS items_total
  FROM kept_lines GROUP BY rid
),
curated_lines AS (
  SELECT k.order_id, CAST(x.pos - 1 AS INTEGER) AS item_pos,
         json_extract_string(x.e, '$.product_id') AS product_id,
         json_extract_string(k.j, '$.customer_id') AS customer_id,
         CAST(make_timestamp(k.ts * 1000) AS DATE) AS order_date,
         CAST(round(CAST(json_extract_string(x.e, '$.quantity') AS DOUBLE)) AS BIGINT) AS quantity,
         CAST(json_extract_string(x.e, '$.unit_price') AS DECIMAL(18, 2)) AS unit_price,
         make_timestamp(k.ts * 1000) AS event_time
  FROM kept k, (SELECT unnest(CAST(json_extract(k.j, '$.items') AS JSON[])) AS e,
                       generate_subscripts(CAST(json_extract(k.j, '$.items') AS JSON[]), 1) AS pos) x
),
curated AS (
  SELECT k.order_id, json_extract_string(k.j, '$.customer_id') AS customer_id,
         CAST(json_extract_string(k.j, '$.price') AS DECIMAL(18, 2)) AS price,
         make_timestamp(k.ts * 1000) AS event_time,
         CAST(make_timestamp(k.ts * 1000) AS DATE) AS order_date,
         CAST(l.item_count AS INTEGER) AS item_count,
         CAST(l.total_quantity AS BIGINT) AS total_quantity, l.items_total
  FROM kept k JOIN line_totals l USING (rid)
)
"""

DAILY_ORDER_METRICS = "WITH " + CURATED_ORDERS + """
SELECT order_date, count(*) AS order_count, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue
FROM curated GROUP BY order_date
"""

MONTHLY_SALES = "WITH " + CURATED_ORDERS + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS orders, CAST(sum(total_quantity) AS BIGINT) AS units,
       CAST(sum(price) AS DECIMAL(38, 2)) AS revenue, count(DISTINCT customer_id) AS customers,
       CAST(round(sum(price) / count(*), 2) AS DECIMAL(38, 2)) AS avg_order_value
FROM curated GROUP BY 1, 2
"""

REVENUE_BY_CUSTOMER = "WITH " + CURATED_ORDERS + """
SELECT customer_id, count(*) AS orders, CAST(sum(total_quantity) AS BIGINT) AS units,
       CAST(sum(price) AS DECIMAL(38, 2)) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM curated GROUP BY customer_id
"""

TOPIC_PARTITION_STATS = """
SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       CAST(sum(octet_length(encode(value))) AS BIGINT) AS value_bytes,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM order_records GROUP BY topic, "partition"
"""

DUPLICATE_REQUESTS = """
SELECT request_key, count(*) AS copies, count(DISTINCT value) AS distinct_bodies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM order_requests GROUP BY request_key HAVING count(*) > 1
"""

FACT_ORDERS = "WITH " + CURATED_ORDERS + """
SELECT order_id, customer_id, order_date, event_time, item_count, total_quantity, price, items_total
FROM curated
"""

FACT_ORDER_ITEMS = "WITH " + CURATED_ORDERS + """
SELECT order_id, item_pos, product_id, customer_id, order_date, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(38, 2)) AS line_amount
FROM curated_lines
"""

REVENUE_BY_PRODUCT = "WITH " + CURATED_ORDERS + """
SELECT l.product_id, c.product_name, c.category, count(*) AS lines,
       count(DISTINCT l.order_id) AS orders, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS revenue
FROM curated_lines l LEFT JOIN product_catalog c USING (product_id)
GROUP BY l.product_id, c.product_name, c.category
"""

TOP_CUSTOMERS = "WITH " + CURATED_ORDERS + """,
per AS (SELECT customer_id, count(*) AS orders, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue
        FROM curated GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, orders, revenue
FROM per ORDER BY revenue DESC, customer_id LIMIT 10
"""

REVENUE_BY_CATEGORY_MONTH = "WITH " + CURATED_ORDERS + """
SELECT c.category, CAST(year(l.order_date) AS INTEGER) AS year,
       CAST(month(l.order_date) AS INTEGER) AS month, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS revenue
FROM curated_lines l LEFT JOIN product_catalog c USING (product_id)
GROUP BY 1, 2, 3
"""

REVENUE_BY_SEGMENT_COUNTRY = "WITH " + CURATED_ORDERS + """
SELECT p.segment, p.country_code, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
       CAST(sum(o.price) AS DECIMAL(38, 2)) AS revenue
FROM curated o LEFT JOIN customer_profiles p USING (customer_id)
GROUP BY 1, 2
"""

DIM_CUSTOMER = "WITH " + CURATED_ORDERS + """
SELECT o.customer_id, min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
       any_value(p.segment) AS segment, any_value(p.country_code) AS country_code,
       any_value(p.signup_date) AS signup_date
FROM curated o LEFT JOIN customer_profiles p USING (customer_id)
GROUP BY o.customer_id
"""

DIM_PRODUCT = "WITH " + CURATED_ORDERS + """
SELECT l.product_id, min(l.order_date) AS first_order_date, max(l.order_date) AS last_order_date,
       any_value(c.product_name) AS product_name, any_value(c.category) AS category,
       any_value(c.brand) AS brand
FROM curated_lines l LEFT JOIN product_catalog c USING (product_id)
GROUP BY l.product_id
"""

DIM_DATE = "WITH " + CURATED_ORDERS + """
SELECT CAST(d AS DATE) AS order_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d
      FROM curated)
"""

HOURLY_ORDER_PROFILE = "WITH " + CURATED_ORDERS + """
SELECT CAST(isodow(event_time) AS INTEGER) AS day_of_week, CAST(hour(event_time) AS INTEGER) AS hour,
       count(*) AS orders, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT order_date) AS days
FROM curated GROUP BY 1, 2
"""

ORDER_SIZE_HISTOGRAM = "WITH " + CURATED_ORDERS + """
SELECT CASE WHEN item_count < 10 THEN CAST(item_count AS VARCHAR)
            WHEN item_count < 20 THEN '10-19' WHEN item_count < 50 THEN '20-49'
            ELSE '50+' END AS bucket,
       count(*) AS orders, CAST(sum(total_quantity) AS BIGINT) AS units,
       CAST(sum(price) AS DECIMAL(38, 2)) AS revenue,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM curated) AS share
FROM curated GROUP BY 1
"""

PRICE_MISMATCH_REPORT = "WITH " + CURATED_ORDERS + """
SELECT order_date, count(*) AS orders,
       count(*) FILTER (WHERE price - items_total <> 0) AS mismatched,
       count(*) FILTER (WHERE price - items_total > 0) AS over,
       count(*) FILTER (WHERE price - items_total < 0) AS under,
       CAST(sum(price - items_total) AS DECIMAL(38, 2)) AS delta_sum,
       CAST(coalesce(max(abs(price - items_total)), 0) AS DECIMAL(38, 2)) AS max_abs_delta
FROM curated GROUP BY order_date
"""

ORDERS_WITHOUT_PROFILE = "WITH " + CURATED_ORDERS + """
SELECT customer_id, count(*) AS orders, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue
FROM curated o
WHERE NOT EXISTS (SELECT 1 FROM customer_profiles p WHERE p.customer_id = o.customer_id)
GROUP BY customer_id
"""

UNKNOWN_PRODUCTS = "WITH " + CURATED_ORDERS + """
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS amount
FROM curated_lines l
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = l.product_id)
GROUP BY product_id
"""

INACTIVE_PRODUCT_SALES = "WITH " + CURATED_ORDERS + """
SELECT l.product_id, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       max(l.order_date) AS last_order_date
FROM curated_lines l JOIN product_catalog c ON c.product_id = l.product_id AND NOT c.is_active
GROUP BY l.product_id
"""

NEW_VS_RETURNING_DAILY = "WITH " + CURATED_ORDERS + """,
firsts AS (SELECT customer_id, min(order_date) AS first_date FROM curated GROUP BY customer_id)
SELECT o.order_date,
       count(DISTINCT o.customer_id) FILTER (WHERE o.order_date = f.first_date) AS new_customers,
       count(*) FILTER (WHERE o.order_date = f.first_date) AS new_orders,
       CAST(coalesce(sum(o.price) FILTER (WHERE o.order_date = f.first_date), 0) AS DECIMAL(38, 2))
           AS new_revenue,
       count(*) FILTER (WHERE o.order_date <> f.first_date) AS returning_orders,
       CAST(coalesce(sum(o.price) FILTER (WHERE o.order_date <> f.first_date), 0) AS DECIMAL(38, 2))
           AS returning_revenue
FROM curated o JOIN firsts f USING (customer_id)
GROUP BY o.order_date
"""

DEDUPE_ORDERS = JUDGED_RECORDS + r""",
valid AS (
  SELECT "partition", "offset", value, json_extract_string(j, '$.order_id') AS order_id,
         CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)::BIGINT AS ts
  FROM judged WHERE is_valid
)
SELECT order_id, "partition", "offset", value, ts AS "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY ts, value, "offset", "partition") AS rn FROM valid)
WHERE rn = 1
"""
DEDUPE_ORDERS = "WITH " + DEDUPE_ORDERS

VIOLATION_SUMMARY = "WITH " + JUDGED_RECORDS + """
SELECT code, count(*) AS records, count(DISTINCT key) AS distinct_keys,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_records) AS share
FROM (SELECT key, unnest(violations) AS code FROM judged)
GROUP BY code
"""

LATE_RECORD_REPORT = "WITH " + JUDGED_RECORDS + """,
v AS (
  SELECT CAST(make_timestamp(CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)::BIGINT * 1000)
              AS DATE) AS event_date,
         epoch_ms(record_time) - CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)::BIGINT
             AS lateness
  FROM judged WHERE is_valid
)
SELECT event_date, count(*) AS records, count(*) FILTER (WHERE lateness > 600000) AS late_records,
       max(lateness) AS max_lateness_ms
FROM v GROUP BY event_date
"""

# Producer log lines parsed into stages and fields (one row per matching line).
PARSED_LOGS = r"""
staged AS (
  SELECT log_file, line_no, value AS line,
         CASE WHEN contains(value, 'Order request received') THEN 'received'
              WHEN contains(value, 'Preparing to send event') THEN 'preparing'
              WHEN contains(value, 'Event sent to Kafka') THEN 'sent'
              WHEN contains(value, 'Failed to send event') THEN 'send_failed'
              WHEN contains(value, 'Order created successfully') THEN 'created'
              WHEN contains(value, 'Failed to create order') THEN 'create_failed' END AS stage
  FROM producer_logs
),
parsed AS (
  SELECT log_file, line_no, stage,
         nullif(regexp_extract(line, 'correlationId: ([^,]*)', 1), '') AS correlation_id,
         CASE WHEN stage IN ('preparing', 'sent', 'send_failed', 'created')
              THEN nullif(regexp_extract(line, 'orderId: ([^,]*)', 1), '') END AS order_id,
         CASE WHEN stage = 'received'
              AND contains(line, 'customerId: ')
              THEN nullif(regexp_extract(line, 'customerId: (.*)$', 1), 'null') END
             AS customer_id,
         CASE WHEN stage = 'preparing'
              THEN TRY_CAST(nullif(regexp_extract(line, 'size: (\d+) bytes', 1), '') AS BIGINT) END
             AS size,
         CASE WHEN stage = 'sent'
              THEN TRY_CAST(nullif(regexp_extract(line, 'partition: (-?\d+)', 1), '') AS INTEGER) END
             AS "partition",
         CASE WHEN stage = 'sent'
              THEN TRY_CAST(nullif(regexp_extract(line, 'offset: (-?\d+)', 1), '') AS BIGINT) END
             AS "offset",
         CASE WHEN stage IN ('sent', 'send_failed', 'created', 'create_failed')
              THEN TRY_CAST(nullif(regexp_extract(line, 'durationMs: (-?\d+)', 1), '') AS BIGINT) END
             AS duration_ms,
         CASE WHEN stage = 'send_failed'
               AND contains(line, 'error: ')
              THEN regexp_extract(line, 'error: (.*)$', 1) END AS error
  FROM staged WHERE stage IS NOT NULL
)
"""

TRACE_REQUESTS = "WITH " + PARSED_LOGS + """
SELECT correlation_id, max(order_id) AS order_id,
       max(customer_id) FILTER (WHERE stage = 'received') AS customer_id,
       max("partition") FILTER (WHERE stage = 'sent') AS "partition",
       max("offset") FILTER (WHERE stage = 'sent') AS "offset",
       max(size) FILTER (WHERE stage = 'preparing') AS size,
       max(duration_ms) FILTER (WHERE stage IN ('created', 'create_failed')) AS request_ms,
       max(duration_ms) FILTER (WHERE stage IN ('sent', 'send_failed')) AS send_ms,
       coalesce(bool_or(stage = 'created'), false) AS accepted,
       CASE WHEN bool_or(stage = 'sent') THEN 'delivered'
            WHEN bool_or(stage = 'create_failed') THEN 'rejected'
            WHEN bool_or(stage = 'send_failed') THEN 'send_failed'
            ELSE 'pending' END AS outcome
FROM parsed WHERE correlation_id IS NOT NULL
GROUP BY correlation_id
"""

SEND_ERROR_SUMMARY = "WITH " + PARSED_LOGS + """
SELECT error, count(DISTINCT correlation_id) AS failures, min(duration_ms) AS min_duration_ms,
       max(duration_ms) AS max_duration_ms
FROM parsed WHERE stage = 'send_failed' GROUP BY error
"""

LOG_COVERAGE = "WITH " + PARSED_LOGS + """
SELECT log_file, count(*) AS lines, count(stage) AS parsed,
       count(*) FILTER (WHERE stage = 'received') AS received,
       count(*) FILTER (WHERE stage = 'preparing') AS preparing,
       count(*) FILTER (WHERE stage = 'sent') AS sent,
       count(*) FILTER (WHERE stage = 'send_failed') AS send_failed,
       count(*) FILTER (WHERE stage = 'created') AS created,
       count(*) FILTER (WHERE stage = 'create_failed') AS create_failed
FROM staged GROUP BY log_file
"""

CUSTOMER_COHORT_RETENTION = "WITH " + CURATED_ORDERS + """,
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
      FROM curated),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
a AS (SELECT c.cohort_month,
             CAST((year(m.month) - year(c.cohort_month)) * 12
                  + month(m.month) - month(c.cohort_month) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM m JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)
"""

CUSTOMER_ORDER_INTERVALS = "WITH " + CURATED_ORDERS + """,
g AS (SELECT customer_id,
             epoch_ms(event_time) - lag(epoch_ms(event_time))
                 OVER (PARTITION BY customer_id ORDER BY event_time, order_id) AS gap
      FROM curated)
SELECT customer_id, count(gap) AS repeat_orders,
       sum(gap) / count(gap) / 86400000.0 AS mean_gap_days,
       min(gap) / 86400000.0 AS min_gap_days, max(gap) / 86400000.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING count(gap) >= 1
"""

PRODUCT_PAIRS = "WITH " + CURATED_ORDERS + """,
d AS (SELECT DISTINCT order_id, product_id FROM curated_lines),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
      FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, orders,
       CAST(orders AS DOUBLE) / (SELECT count(*) FROM curated) AS support
FROM p
"""

PRODUCT_DAILY_PRICES = "WITH " + CURATED_ORDERS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, order_date
                                   ORDER BY event_time DESC, order_id DESC, item_pos DESC) AS rn
      FROM curated_lines)
SELECT product_id, order_date, min(unit_price) AS min_price, max(unit_price) AS max_price,
       max(unit_price) FILTER (WHERE rn = 1) AS last_price,
       count(DISTINCT unit_price) AS distinct_prices, count(*) AS lines
FROM r GROUP BY product_id, order_date
"""

CUSTOMER_RFM_SCORES = "WITH " + CURATED_ORDERS + """,
per AS (SELECT customer_id, count(*) AS orders, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue,
               max(order_date) AS last_order_date
        FROM curated GROUP BY customer_id),
b AS (SELECT per.*, CAST((SELECT max(last_order_date) FROM per) - last_order_date AS INTEGER)
                    AS recency_days FROM per),
s AS (SELECT customer_id, recency_days, orders, revenue,
             CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY orders, customer_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY revenue, customer_id) AS INTEGER) AS m_score
      FROM b)
SELECT customer_id, recency_days, orders, revenue, r_score, f_score, m_score,
       concat(r_score, f_score, m_score) AS rfm
FROM s
"""

STREAM_TOPIC_LANDING = """
SELECT topic, "partition", "offset", key, value, "timestamp" AS record_time,
       CAST(timezone('UTC', "timestamp") AS DATE) AS record_date
FROM order_records
"""

STREAM_CURATE_ORDERS = "WITH " + JUDGED_RECORDS + """,
v AS (SELECT "partition", "offset", j,
             CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)::BIGINT AS ts
      FROM judged WHERE is_valid)
SELECT "partition", "offset", json_extract_string(j, '$.order_id') AS order_id,
       json_extract_string(j, '$.customer_id') AS customer_id,
       CAST(json_extract_string(j, '$.price') AS DECIMAL(18, 2)) AS price,
       make_timestamp(ts * 1000) AS event_time, CAST(make_timestamp(ts * 1000) AS DATE) AS order_date,
       CAST(json_array_length(j, '$.items') AS INTEGER) AS item_count
FROM v
"""

NULL_CHECKS = "WITH " + JUDGED_RECORDS + """,
n AS (
  SELECT count(*) AS row_count,
         count(*) FILTER (WHERE root_t IS DISTINCT FROM 'OBJECT'
                          OR t_oid IS DISTINCT FROM 'VARCHAR') AS order_id,
         count(*) FILTER (WHERE root_t IS DISTINCT FROM 'OBJECT'
                          OR t_cid IS DISTINCT FROM 'VARCHAR') AS customer_id,
         count(*) FILTER (WHERE root_t IS DISTINCT FROM 'OBJECT'
                          OR t_items IS DISTINCT FROM 'ARRAY') AS items,
         count(*) FILTER (WHERE root_t IS DISTINCT FROM 'OBJECT'
                          OR t_price IS NULL
                          OR t_price NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS price,
         count(*) FILTER (WHERE NOT coalesce(root_t = 'OBJECT' AND (
                            (t_ts IN ('BIGINT', 'UBIGINT')
                             AND TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT)
                                 IS NOT NULL)
                            OR (t_ts = 'DOUBLE' AND d_ts = floor(d_ts)
                                AND d_ts >= -9223372036854775808.0
                                AND d_ts < 9223372036854775808.0)), false)) AS "timestamp"
  FROM typed
)
SELECT 'order_id' AS column_name, row_count, order_id AS null_count, order_id = 0 AS passed FROM n
UNION ALL SELECT 'customer_id', row_count, customer_id, customer_id = 0 FROM n
UNION ALL SELECT 'items', row_count, items, items = 0 FROM n
UNION ALL SELECT 'price', row_count, price, price = 0 FROM n
UNION ALL SELECT 'timestamp', row_count, "timestamp", "timestamp" = 0 FROM n
"""

DUPLICATE_CHECKS = "WITH " + JUDGED_RECORDS + """,
d AS (SELECT s_oid AS order_id, value FROM typed WHERE root_t = 'OBJECT' AND t_oid = 'VARCHAR')
SELECT order_id, count(*) AS copies, count(DISTINCT value) AS distinct_payloads,
       CASE WHEN count(DISTINCT value) = 1 THEN 'redelivery' ELSE 'conflict' END AS kind
FROM d GROUP BY order_id HAVING count(*) > 1
"""
