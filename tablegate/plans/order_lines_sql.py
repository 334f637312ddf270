"""Reference SQL (DuckDB dialect) for the order-line jobs, used by the test-suite.

The statements restate the order-line contract independently of the Spark code:
the same conversions and the same 18 enforced rules, written in SQL over the
tables ``order_lines``, ``field_specs`` and ``rule_catalog``.  DuckDB's ``$``
does not match before a final line break as Java's does, so the format rules
allow one optional ``\\n`` before the end.
"""

CONFORMED_ORDER_LINES = r"""
WITH t AS (
  SELECT source_key, line_no, landed_at,
    nullif(row_id, '') AS row_id, nullif(order_id, '') AS order_id, nullif(order_date, '') AS order_date,
    nullif(ship_date, '') AS ship_date, nullif(ship_mode, '') AS ship_mode, nullif(customer_id, '') AS customer_id,
    nullif(customer_name, '') AS customer_name, nullif(segment, '') AS segment, nullif(country, '') AS country,
    nullif(city, '') AS city, nullif(state, '') AS state, nullif(postal_code, '') AS postal_code,
    nullif(region, '') AS region, nullif(product_id, '') AS product_id, nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category, nullif(product_name, '') AS product_name,
    trim(sales) AS sales, trim(quantity) AS quantity, trim(discount) AS discount, trim(profit) AS profit
  FROM order_lines
)
SELECT source_key, line_no, landed_at,
  CASE WHEN regexp_full_match(trim(row_id), '[+-]?[0-9]+(\.[0-9]*)?')
       THEN try_cast(regexp_extract(trim(row_id), '^[+-]?[0-9]+') AS INTEGER) END AS row_id,
  order_id,
  CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_date,
  CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_strptime(ship_date, '%m/%d/%Y')::DATE END AS ship_date,
  ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id,
  category, sub_category, product_name,
  CASE WHEN regexp_full_match(sales, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(sales AS DOUBLE)
       WHEN regexp_full_match(lower(sales), '[+-]?nan') THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(lower(sales), '\+?inf(inity)?') THEN 'Infinity'::DOUBLE
       WHEN regexp_full_match(lower(sales), '-inf(inity)?') THEN '-Infinity'::DOUBLE END AS sales,
  CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]*)?')
       THEN try_cast(regexp_extract(quantity, '^[+-]?[0-9]+') AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(discount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(discount AS DOUBLE)
       WHEN regexp_full_match(lower(discount), '[+-]?nan') THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(lower(discount), '\+?inf(inity)?') THEN 'Infinity'::DOUBLE
       WHEN regexp_full_match(lower(discount), '-inf(inity)?') THEN '-Infinity'::DOUBLE END AS discount,
  CASE WHEN regexp_full_match(profit, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(profit AS DOUBLE)
       WHEN regexp_full_match(lower(profit), '[+-]?nan') THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(lower(profit), '\+?inf(inity)?') THEN 'Infinity'::DOUBLE
       WHEN regexp_full_match(lower(profit), '-inf(inity)?') THEN '-Infinity'::DOUBLE END AS profit
FROM t
"""

# One column per enforced rule (NULL = unknown), over the conformed lines.
_RULE_CHECKS = r"""
  regexp_matches(order_id, '^[A-Z]{2}-\d{4}-\d{6}\n?$') AS r1,
  order_date IS NOT NULL AS r2,
  ship_date IS NOT NULL AS r3,
  ship_mode IN ('Second Class', 'Standard Class', 'First Class', 'Same Day') AS r4,
  regexp_matches(customer_id, '^[A-Za-z]{2}-\d{5}\n?$') AS r5,
  customer_name IS NOT NULL AS r6,
  country IS NOT NULL AS r7,
  city IS NOT NULL AS r8,
  state IS NOT NULL AS r9,
  region IN ('South', 'West', 'Central', 'East') AS r10,
  regexp_matches(product_id, '^[A-Z]{2,3}-[A-Z]{2,3}-\d{8}\n?$') AS r11,
  category IN ('Furniture', 'Office Supplies', 'Technology') AS r12,
  sub_category IS NOT NULL AS r13,
  postal_code IS NOT NULL AS r14,
  CASE WHEN isnan(sales) THEN false ELSE sales BETWEEN 0 AND 5000 END AS r15,
  quantity BETWEEN 1 AND 20 AS r16,
  CASE WHEN isnan(discount) THEN false ELSE discount BETWEEN 0.0 AND 0.9 END AS r17,
  CASE WHEN isnan(profit) THEN false ELSE profit BETWEEN -2000 AND 2000 END AS r18
"""

_VERDICT = ("r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9 AND r10 AND r11 AND r12 AND r13 "
            "AND r14 AND r15 AND r16 AND r17 AND r18")

CHECKED_ORDER_LINES = f"""
WITH c AS ({CONFORMED_ORDER_LINES})
SELECT *, {_RULE_CHECKS} FROM c
"""

VERDICT_COUNTS = f"""
WITH j AS ({CHECKED_ORDER_LINES}), v AS (SELECT {_VERDICT} AS verdict FROM j)
SELECT 'TRUE' AS verdict, count(*) FILTER (WHERE verdict) AS n FROM v
UNION ALL SELECT 'FALSE', count(*) FILTER (WHERE NOT verdict) FROM v
UNION ALL SELECT 'UNKNOWN', count(*) FILTER (WHERE verdict IS NULL) FROM v
"""

RULE_FAILURE_COUNTS = f"""
WITH j AS ({CHECKED_ORDER_LINES}),
u AS ({" UNION ALL ".join(f"SELECT 'R{i}' AS rule_id, r{i} AS ok FROM j" for i in range(1, 19))})
SELECT rc.rule_id, rc.seq, rc.column_name,
  count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed,
  count(*) FILTER (WHERE ok IS NULL) AS unknown
FROM u JOIN rule_catalog rc USING (rule_id)
GROUP BY ALL
"""

ROW_VERDICTS = f"""
WITH j AS ({CHECKED_ORDER_LINES})
SELECT source_key, line_no, landed_at, {_VERDICT} AS verdict FROM j
"""

ACCEPTED_ORDER_LINES = f"""
WITH j AS ({CHECKED_ORDER_LINES})
SELECT * EXCLUDE ({", ".join(f"r{i}" for i in range(1, 19))}) FROM j WHERE {_VERDICT}
"""

REJECTED_ORDER_LINES = f"""
WITH j AS ({CHECKED_ORDER_LINES})
SELECT * EXCLUDE ({", ".join(f"r{i}" for i in range(1, 19))}) FROM j WHERE NOT coalesce({_VERDICT}, false)
"""

LOST_ORDER_LINES = f"""
WITH j AS ({CHECKED_ORDER_LINES})
SELECT * EXCLUDE ({", ".join(f"r{i}" for i in range(1, 19))}) FROM j WHERE ({_VERDICT}) IS NULL
"""

RECONCILE_ZONE_COUNTS = f"""
WITH j AS ({CHECKED_ORDER_LINES}), v AS (SELECT source_key, {_VERDICT} AS verdict FROM j)
SELECT source_key, count(*) AS rows, count(*) FILTER (WHERE verdict) AS accepted,
  count(*) FILTER (WHERE NOT verdict) AS rejected, count(*) FILTER (WHERE verdict IS NULL) AS lost
FROM v GROUP BY source_key
"""

DUPLICATE_ORDER_LINES = """
SELECT source_key, landed_at, line_no, count(*) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""

LATEST_DELIVERY_PER_FILE = """
SELECT * FROM order_lines o
WHERE landed_at = (SELECT max(landed_at) FROM order_lines i WHERE i.source_key = o.source_key)
"""


# --- audits ---------------------------------------------------------------------------

# Column conversions as SQL expressions over a raw text column ``x``.
_INT = ("CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\\.[0-9]*)?') "
        "THEN try_cast(regexp_extract(trim({x}), '^[+-]?[0-9]+') AS INTEGER) END")
_DOUBLE = ("CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "THEN try_cast(trim({x}) AS DOUBLE) "
           "WHEN regexp_full_match(lower(trim({x})), '[+-]?nan|\\+?inf(inity)?|-inf(inity)?') THEN 0 END")
_DATE = ("CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
         "THEN try_strptime({x}, '%m/%d/%Y')::DATE END")
_TYPED = {"row_id": _INT, "quantity": _INT, "sales": _DOUBLE, "discount": _DOUBLE, "profit": _DOUBLE,
          "order_date": _DATE, "ship_date": _DATE}
_TEXT_COLUMNS = ("row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
                 "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
                 "sub_category", "product_name", "sales", "quantity", "discount", "profit")

CAST_FAILURES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS n FROM order_lines "
    f"WHERE {c} IS NOT NULL AND {c} <> '' AND ({_TYPED[c].format(x=c)}) IS NULL GROUP BY {c}"
    for c in _TYPED)

# Domains of the enforced domain rules: column -> allowed values.
_DOMAINS = {"ship_mode": ("Second Class", "Standard Class", "First Class", "Same Day"),
            "region": ("South", "West", "Central", "East"),
            "category": ("Furniture", "Office Supplies", "Technology")}


def _near(c: str) -> str:
    cases = " ".join(f"WHEN lower(trim(value)) = '{a.lower()}' THEN '{a}'" for a in _DOMAINS[c])
    return f"CASE {cases} END"


DOMAIN_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, value, count(*) AS n, {_near(c)} AS near FROM "
    f"(SELECT nullif({c}, '') AS value FROM order_lines) WHERE value IS NOT NULL AND value NOT IN "
    f"({', '.join(repr(a) for a in _DOMAINS[c])}) GROUP BY value"
    for c in _DOMAINS)

_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

NULL_TOKEN_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS token, count(*) AS n FROM order_lines "
    f"WHERE {c} IS NULL OR {c} IN ({', '.join(repr(t) for t in _TOKENS)}) GROUP BY {c}"
    for c in _TEXT_COLUMNS)

_ALL_COLUMNS = ("source_key", "line_no", "landed_at") + _TEXT_COLUMNS

NULL_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS pos, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"{'count(*) FILTER (WHERE ' + c + " = '')" if c in _TEXT_COLUMNS or c == 'source_key' else '0'} AS empty, "
    f"round_even((count(*) - count({c})) * 100.0 / count(*), 2) AS null_pct FROM order_lines"
    for i, c in enumerate(_ALL_COLUMNS))

_RULE_UNION = " UNION ALL ".join(f"SELECT source_key, landed_at, 'R{i}' AS rule_id, {i} AS seq, r{i} AS ok FROM j"
                                 for i in range(1, 19))

RULE_FAILURES_BY_FILE = f"""
WITH j AS ({CHECKED_ORDER_LINES}), u AS ({_RULE_UNION})
SELECT source_key, rule_id, count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE ok IS NULL) AS unknown
FROM u GROUP BY ALL HAVING count(*) FILTER (WHERE ok IS NULL OR NOT ok) > 0
"""

QUALITY_SCORECARD_BY_FILE = f"""
WITH j AS ({CHECKED_ORDER_LINES}),
d AS (SELECT source_key, landed_at, count(*) AS rows, count(*) FILTER (WHERE {_VERDICT}) AS accepted
      FROM j GROUP BY ALL),
u AS ({_RULE_UNION}),
f AS (SELECT source_key, landed_at, rule_id, seq, count(*) FILTER (WHERE NOT ok) AS failed FROM u GROUP BY ALL),
w AS (SELECT source_key, landed_at, rule_id, failed,
        row_number() OVER (PARTITION BY source_key, landed_at ORDER BY failed DESC, seq) AS k
      FROM f WHERE failed > 0)
SELECT d.source_key, d.landed_at, rows, accepted, round_even(accepted / rows, 4) AS accept_rate,
  w.rule_id AS worst_rule, coalesce(w.failed, 0) AS worst_failed
FROM d LEFT JOIN w ON d.source_key = w.source_key AND d.landed_at = w.landed_at AND w.k = 1
"""

NOTED_RULE_VIOLATIONS = f"""
WITH a AS ({ACCEPTED_ORDER_LINES}),
u AS (SELECT 'U1' AS rule_id, 'segment' AS column_name,
        segment IN ('Consumer', 'Corporate', 'Home Office') AS ok FROM a
      UNION ALL
      SELECT 'U2', 'sub_category', sub_category IN ('Bookcases', 'Chairs', 'Tables', 'Furnishings', 'Labels',
        'Storage', 'Art', 'Binders', 'Appliances', 'Paper', 'Envelopes', 'Fasteners', 'Supplies', 'Phones',
        'Accessories', 'Machines', 'Copiers') FROM a)
SELECT rule_id, column_name, count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE ok IS NULL) AS unknown,
  count(*) FILTER (WHERE ok) AS passed
FROM u GROUP BY ALL
"""

_DISTINCT_LINES = "SELECT DISTINCT * FROM order_lines"
_DIFFS = " OR ".join(f"l.{c} IS DISTINCT FROM e.{c}" for c in _TEXT_COLUMNS)

REDELIVERY_CHANGES = f"""
WITH lines AS ({_DISTINCT_LINES}),
d AS (SELECT DISTINCT source_key, landed_at FROM order_lines),
p AS (SELECT source_key, landed_at,
        lag(landed_at) OVER (PARTITION BY source_key ORDER BY landed_at) AS previous_landed_at FROM d),
pairs AS (SELECT * FROM p WHERE previous_landed_at IS NOT NULL),
l AS (SELECT pairs.source_key, pairs.landed_at, pairs.previous_landed_at, lines.* EXCLUDE (source_key, landed_at)
      FROM pairs JOIN lines ON lines.source_key = pairs.source_key AND lines.landed_at = pairs.landed_at),
e AS (SELECT pairs.source_key, pairs.landed_at, pairs.previous_landed_at, lines.* EXCLUDE (source_key, landed_at)
      FROM pairs JOIN lines ON lines.source_key = pairs.source_key AND lines.landed_at = pairs.previous_landed_at)
SELECT pairs.source_key, pairs.landed_at, pairs.previous_landed_at,
  (SELECT count(*) FROM e WHERE e.source_key = pairs.source_key AND e.landed_at = pairs.landed_at
     AND e.line_no NOT IN (SELECT line_no FROM l WHERE l.source_key = e.source_key AND l.landed_at = e.landed_at))
     AS dropped,
  (SELECT count(*) FROM l WHERE l.source_key = pairs.source_key AND l.landed_at = pairs.landed_at
     AND l.line_no NOT IN (SELECT line_no FROM e WHERE e.source_key = l.source_key AND e.landed_at = l.landed_at))
     AS added,
  (SELECT count(*) FROM l JOIN e USING (source_key, landed_at, line_no)
     WHERE l.source_key = pairs.source_key AND l.landed_at = pairs.landed_at AND ({_DIFFS})) AS changed,
  (SELECT count(*) FROM l JOIN e USING (source_key, landed_at, line_no)
     WHERE l.source_key = pairs.source_key AND l.landed_at = pairs.landed_at AND NOT ({_DIFFS})) AS same
FROM pairs
"""

REJECT_REASONS = f"""
WITH j AS ({CHECKED_ORDER_LINES}),
r AS (SELECT source_key, line_no, landed_at, {_VERDICT} AS verdict,
        list_filter([{", ".join(f"CASE WHEN NOT r{i} THEN 'R{i}' END" for i in range(1, 19))}], lambda x: x IS NOT NULL)
          AS failed_rules,
        list_filter([{", ".join(f"CASE WHEN r{i} IS NULL THEN 'R{i}' END" for i in range(1, 19))}],
          lambda x: x IS NOT NULL) AS unknown_rules,
        row_number() OVER (PARTITION BY source_key, line_no, landed_at) AS copy
      FROM j),
o AS (SELECT *, row_number() OVER (PARTITION BY source_key, line_no, landed_at) AS copy FROM order_lines)
SELECT r.source_key, r.line_no, r.landed_at, failed_rules, unknown_rules,
  [{", ".join(f"o.{c}" for c in _TEXT_COLUMNS)}] AS raw
FROM r JOIN o USING (source_key, line_no, landed_at, copy)
WHERE NOT coalesce(verdict, false)
"""

_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ("source_key", "landed_at", "line_no") + _TEXT_COLUMNS)

SPLIT_PREVIEW = f"""
WITH j AS ({CHECKED_ORDER_LINES}),
z AS (SELECT * EXCLUDE ({", ".join(f"r{i}" for i in range(1, 19))}),
        CASE WHEN {_VERDICT} THEN 'accepted' ELSE 'rejected' END AS zone FROM j),
p AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY {_ORDER}) AS pos FROM z)
SELECT zone, pos::INT AS pos, source_key, line_no, landed_at, {", ".join(_TEXT_COLUMNS)}
FROM p WHERE (zone = 'accepted' AND pos <= 10) OR (zone = 'rejected' AND pos <= 50)
"""

LATE_ORDER_LINES = f"""
WITH c AS ({CONFORMED_ORDER_LINES})
SELECT source_key, line_no, landed_at, order_id, order_date, datediff('day', order_date, landed_at::DATE)::INTEGER AS lag_days
FROM c WHERE datediff('day', order_date, landed_at::DATE) > 90
"""

RENAME_BY_POSITION = "SELECT * FROM order_lines"

_RULES = ", ".join(f"r{i}" for i in range(1, 19))

REJECTED_ORDER_LINES_PARITY = f"""
WITH j AS ({CHECKED_ORDER_LINES})
SELECT * EXCLUDE ({_RULES}) FROM j WHERE NOT ({_VERDICT})
"""

CLEANSE_ORDER_LINES = f"""
WITH j AS ({CHECKED_ORDER_LINES})
SELECT * EXCLUDE ({_RULES}), CASE WHEN {_VERDICT} THEN 'accepted' ELSE 'rejected' END AS zone FROM j
"""

CLEANSE_ORDER_LINES_PARITY = f"""
WITH j AS ({CHECKED_ORDER_LINES})
SELECT * EXCLUDE ({_RULES}), CASE WHEN {_VERDICT} THEN 'accepted' ELSE 'rejected' END AS zone FROM j
WHERE ({_VERDICT}) IS NOT NULL
"""

RELOAD_REDELIVERED_FILES = f"""
WITH z AS ({CLEANSE_ORDER_LINES})
SELECT * FROM z WHERE landed_at = (SELECT max(landed_at) FROM order_lines o WHERE o.source_key = z.source_key)
"""

STREAM_VERDICT_COUNTS_BY_FILE = f"""
WITH j AS ({CHECKED_ORDER_LINES}), v AS (SELECT source_key, landed_at, {_VERDICT} AS verdict FROM j)
SELECT source_key, landed_at, count(*) AS rows, count(*) FILTER (WHERE verdict) AS accepted,
  count(*) FILTER (WHERE NOT verdict) AS rejected, count(*) FILTER (WHERE verdict IS NULL) AS lost
FROM v GROUP BY ALL
"""

STREAM_VALUE_FREQUENCIES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM order_lines WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("ship_mode", "segment", "region", "category", "sub_category"))

ROUTE_OBJECT_EVENTS = r"""
WITH f AS (SELECT notification_id, records[1] AS r FROM object_events WHERE len(records) > 0),
q AS (SELECT notification_id, r.bucket AS bucket, r.object_key AS k FROM f
      WHERE starts_with(r.event_name, 'ObjectCreated:') AND starts_with(r.object_key, 'bronce/orders/')
        AND ends_with(r.object_key, '.csv')),
p AS (SELECT notification_id, bucket, k, regexp_extract(k, '^(.*/)', 1) AS folder,
        replace(regexp_extract(k, '([^/]*)$', 1), '.csv', '') AS stem FROM q)
SELECT notification_id, 's3://' || bucket || '/' || k AS input_path,
  's3://' || bucket || '/' || regexp_replace(folder, 'bronce/', 'silver/') || stem || '/' AS accepted_path,
  's3://' || bucket || '/' || regexp_replace(folder, 'bronce/', 'reject/') || stem || '/' AS reject_path
FROM p
"""

LATE_LINES_BY_FILE = f"""
WITH c AS ({CONFORMED_ORDER_LINES}), l AS (SELECT *, datediff('day', order_date, landed_at::DATE)::INTEGER AS lag FROM c)
SELECT source_key, landed_at, count(*) AS rows, count(*) FILTER (WHERE lag > 90) AS late, max(lag) AS max_lag_days
FROM l GROUP BY ALL
"""

_TREND_UNION = " UNION ALL ".join(
    f"SELECT date_trunc('month', landed_at)::DATE AS month, 'R{i}' AS rule_id, r{i} AS ok FROM j" for i in range(1, 19))

RULE_FAILURE_TREND = f"""
WITH j AS ({CHECKED_ORDER_LINES}), u AS ({_TREND_UNION})
SELECT month, rule_id, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS failed,
  count(*) FILTER (WHERE ok IS NULL) AS unknown
FROM u GROUP BY ALL
"""
