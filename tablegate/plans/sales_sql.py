"""Reference SQL (DuckDB dialect) for the sales jobs, used by the test-suite."""

from tablegate.plans.order_lines_sql import ACCEPTED_ORDER_LINES

CLEAN_SALES = f"""
SELECT DISTINCT ON (source_key, landed_at, line_no) * FROM ({ACCEPTED_ORDER_LINES})
WHERE (source_key, landed_at) IN (SELECT (source_key, max(landed_at)) FROM order_lines GROUP BY source_key)
"""

GOLD_MONTHLY_SALES = rf"""
WITH b AS (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ({CLEAN_SALES}))
SELECT order_month, CASE WHEN grouping(region) = 1 THEN 'ALL' ELSE region END AS region,
  CASE WHEN grouping(category) = 1 THEN 'ALL' ELSE category END AS category,
  count(*) AS lines, count(DISTINCT upper(regexp_replace(order_id, '\n$', ''))) AS orders,
  count(DISTINCT upper(regexp_replace(customer_id, '\n$', ''))) AS customers,
  sum(quantity)::BIGINT AS quantity, sum(sales) AS sales, sum(profit) AS profit
FROM b GROUP BY GROUPING SETS ((order_month, b.region, b.category), (order_month, b.region),
  (order_month, b.category), (order_month))
"""

MONTHLY_SALES_REVISIONS = f"""
WITH months AS (
  SELECT unnest(generate_series(min(date_trunc('month', landed_at)), max(date_trunc('month', landed_at)),
                                INTERVAL 1 MONTH))::DATE AS as_of_month FROM order_lines),
latest AS (
  SELECT as_of_month, source_key, max(landed_at) AS landed_at
  FROM months JOIN (SELECT DISTINCT source_key, landed_at FROM order_lines) d
    ON d.landed_at < as_of_month + INTERVAL 1 MONTH GROUP BY ALL),
lines AS (
  SELECT DISTINCT ON (source_key, landed_at, line_no) source_key, landed_at, sales,
    date_trunc('month', order_date)::DATE AS order_month FROM ({ACCEPTED_ORDER_LINES})),
known AS (
  SELECT order_month, as_of_month, count(*) AS lines, sum(sales) AS sales
  FROM latest JOIN lines USING (source_key, landed_at) GROUP BY ALL),
born AS (SELECT order_month, min(as_of_month) AS born FROM known GROUP BY ALL)
SELECT order_month, as_of_month, coalesce(lines, 0)::BIGINT AS lines, coalesce(sales, 0)::DOUBLE AS sales
FROM born JOIN months ON as_of_month >= born LEFT JOIN known USING (order_month, as_of_month)
"""

BUILD_MASTER_DATA = rf"""
WITH b AS ({CLEAN_SALES}),
c AS (SELECT upper(regexp_replace(customer_id, '\n$', '')) AS id, * FROM b),
p AS (SELECT upper(regexp_replace(product_id, '\n$', '')) AS id, * FROM b),
v AS (
  SELECT 'customer' AS entity, id, 'customer_name' AS attribute, customer_name AS value FROM c
  UNION ALL SELECT 'customer', id, 'segment', segment FROM c
  UNION ALL SELECT 'product', id, 'product_name', product_name FROM p
  UNION ALL SELECT 'product', id, 'category', category FROM p
  UNION ALL SELECT 'product', id, 'sub_category', sub_category FROM p),
n AS (SELECT entity, id, attribute, value, count(*) AS n FROM v GROUP BY ALL)
SELECT entity, id, attribute, first(value ORDER BY value IS NULL, n DESC, value) AS value,
  count(value) AS variants, sum(n)::BIGINT AS lines
FROM n GROUP BY entity, id, attribute
"""
