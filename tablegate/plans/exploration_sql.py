"""Reference SQL (DuckDB dialect) for the exploration jobs over ``store_extract``.

Statements are spelled out column by column from the extract's fixed layout.
Missing means NULL, or NaN in floating-point columns.  Histogram bins are
stated directly as value ranges, independently of the Spark binning arithmetic.
"""

# The extract's layout: (column, type) in table order.
STORE_COLUMNS = (
    ("row_id", "bigint"), ("order_id", "string"), ("order_date", "string"), ("ship_date", "string"),
    ("ship_mode", "string"), ("customer_id", "string"), ("customer_name", "string"), ("segment", "string"),
    ("country", "string"), ("city", "string"), ("state", "string"), ("postal_code", "double"),
    ("region", "string"), ("product_id", "string"), ("category", "string"), ("sub_category", "string"),
    ("product_name", "string"), ("sales", "double"), ("quantity", "bigint"), ("discount", "double"),
    ("profit", "double"),
)
EXAMINED = ("order_id", "order_date", "ship_mode", "customer_id", "customer_name", "segment", "country", "city",
            "state", "region", "product_id", "category", "sub_category", "product_name")
NUMERIC = tuple(c for c, t in STORE_COLUMNS if t != "string")
TEXT = tuple(c for c, t in STORE_COLUMNS if t == "string")
TYPES = dict(STORE_COLUMNS)


def _value(c: str) -> str:
    # NaN is found through its text form: DuckDB folds ``isnan`` inside CASE away on
    # Parquet doubles whose statistics hold no NaN bound.
    if TYPES[c] == "double":
        return f"CASE WHEN lower({c}::VARCHAR) LIKE '%nan' THEN NULL ELSE {c} END"
    return c


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


def _mode_sql(c: str) -> str:
    return (f"(SELECT v::VARCHAR FROM (SELECT {_value(c)} AS v FROM store_extract) WHERE v IS NOT NULL "
            f"GROUP BY v ORDER BY count(*) DESC, v ASC LIMIT 1)")


def _profile_part(pos: int, c: str) -> str:
    t = TYPES[c]
    head = (f"SELECT '{c}' AS column_name, {pos} AS pos, '{t}' AS dtype, count(v) AS n, "
            f"count(*) - count(v) AS nulls, round_even((count(*) - count(v)) * 100.0 / count(*), 2) AS null_pct")
    if t == "string":
        stats = ("NULL::DOUBLE AS mean, NULL::DOUBLE AS median, " + _mode_sql(c) + " AS mode, NULL::DOUBLE AS min, "
                 "NULL::DOUBLE AS max, NULL::DOUBLE AS skewness, NULL::DOUBLE AS kurtosis, NULL::DOUBLE AS stddev")
    else:
        stats = (f"round_even(avg(v), 2) AS mean, round_even(median(v), 2) AS median, {_mode_sql(c)} AS mode, "
                 "round_even(min(v), 2) AS min, round_even(max(v), 2) AS max, "
                 "round_even(CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END, 2)"
                 " AS skewness, "
                 "round_even(CASE WHEN count(v) < 4 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE kurtosis(v) END, 2)"
                 " AS kurtosis, round_even(stddev_samp(v), 2) AS stddev")
    return f"{head}, {stats} FROM (SELECT {_value(c)}::{'VARCHAR' if t == 'string' else 'DOUBLE'} AS v FROM store_extract)"


COLUMN_PROFILE = _union(_profile_part(i + 1, c) for i, (c, _) in enumerate(STORE_COLUMNS))

EXACT_MEDIANS = _union(f"SELECT '{c}' AS column_name, count(v) AS n, median(v)::DOUBLE AS median "
                       f"FROM (SELECT {_value(c)}::DOUBLE AS v FROM store_extract)" for c in NUMERIC)

COLUMN_MODES = _union(
    f"SELECT '{c}' AS column_name, {_mode_sql(c)} AS mode, "
    f"coalesce((SELECT count(*) FROM (SELECT {_value(c)} AS v FROM store_extract) WHERE v IS NOT NULL "
    f"GROUP BY v ORDER BY count(*) DESC, v ASC LIMIT 1), 0) AS mode_count"
    for c, _ in STORE_COLUMNS)

DISTINCT_COUNTS = _union(f"SELECT '{c}' AS column_name, count(DISTINCT {_value(c)}) AS n_distinct FROM store_extract"
                         for c, _ in STORE_COLUMNS)

_LONG_TEXT = _union(f"SELECT '{c}' AS column_name, {c} AS value FROM store_extract WHERE {c} IS NOT NULL"
                    for c in TEXT)

VALUE_FREQUENCIES = f"SELECT column_name, value, count(*) AS n FROM ({_LONG_TEXT}) GROUP BY ALL"


def _ranked(columns, k: int, most: bool) -> str:
    long = _union(f"SELECT '{c}' AS column_name, {c} AS value FROM store_extract WHERE {c} IS NOT NULL"
                  for c in columns)
    order = "n DESC, value ASC" if most else "n ASC, value DESC"
    return (f"SELECT column_name, rank::INT AS rank, value, n FROM ("
            f"SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY {order}) AS rank "
            f"FROM (SELECT column_name, value, count(*) AS n FROM ({long}) GROUP BY ALL)) WHERE rank <= {k}")


TOP_VALUES = _ranked(EXAMINED, 5, True)
BOTTOM_VALUES = _ranked(EXAMINED, 5, False)
CATEGORY_BARS = _ranked(TEXT, 10, True)

_LONG_FIRST = _union(f"SELECT '{c}' AS column_name, {c} AS value, row_id FROM store_extract" for c in EXAMINED)

FIRST_DISTINCT_VALUES = (
    "SELECT column_name, pos::INT AS pos, value, first_row_id FROM ("
    "SELECT column_name, value, first_row_id, row_number() OVER (PARTITION BY column_name ORDER BY first_row_id) AS pos "
    f"FROM (SELECT column_name, value, min(row_id) AS first_row_id FROM ({_LONG_FIRST}) GROUP BY ALL)) WHERE pos <= 20")

_LONG_FINITE = _union(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS x FROM store_extract "
                      f"WHERE ({_value(c)}) IS NOT NULL AND lower({c}::VARCHAR) NOT LIKE '%inf%'" for c in NUMERIC)

EQUAL_WIDTH_HISTOGRAMS = f"""
WITH v AS ({_LONG_FINITE}),
b0 AS (SELECT column_name, min(x) AS mn, max(x) AS mx FROM v GROUP BY column_name),
b AS (SELECT column_name,
        CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b0),
e AS (SELECT column_name, i AS bin, lo + i * ((hi - lo) / 50) AS lower,
        CASE WHEN i + 1 = 50 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 50) END AS upper
      FROM b, range(50) t(i))
SELECT e.column_name, e.bin::INT AS bin, e.lower, e.upper,
  (SELECT count(*) FROM v WHERE v.column_name = e.column_name AND v.x >= e.lower
     AND (v.x < e.upper OR (e.bin = 49 AND v.x <= e.upper))) AS n
FROM e
"""


def _corr(a: str, b: str) -> str:
    va, vb = f"({_value(a)})::DOUBLE", f"({_value(b)})::DOUBLE"
    r = (f"CASE WHEN regr_count({vb}, {va}) >= 2 AND regr_sxx({vb}, {va}) * regr_syy({vb}, {va}) > 0 "
         f"THEN regr_sxy({vb}, {va}) / sqrt(regr_sxx({vb}, {va}) * regr_syy({vb}, {va})) END")
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, round_even({r}, 2) AS r FROM store_extract"


CORRELATION_PAIRS = _union(_corr(a, b) for a in NUMERIC for b in NUMERIC)

CORRELATION_THRESHOLD = (f"SELECT col_a, col_b, CASE WHEN abs(r) >= 0.3 THEN r END AS r "
                         f"FROM ({CORRELATION_PAIRS})")

INDEX_SERIES = _union(
    f"SELECT '{c}' AS column_name, idx, v AS value FROM (SELECT (row_number() OVER (ORDER BY row_id)) - 1 AS idx, "
    f"({_value(c)})::DOUBLE AS v FROM store_extract) WHERE v IS NOT NULL" for c in NUMERIC)

TARGET_PAIRS = _union(
    f"SELECT '{c}' AS column_name, row_id, ({_value(c)})::DOUBLE AS x, ({_value('profit')})::DOUBLE AS y "
    f"FROM store_extract WHERE ({_value(c)}) IS NOT NULL AND ({_value('profit')}) IS NOT NULL"
    for c in NUMERIC if c != "profit")

COLUMN_KINDS = _union(
    f"SELECT '{c}' AS column_name, {i + 1} AS pos, '{t}' AS dtype, "
    f"'{'categorical' if t == 'string' else 'numeric'}' AS kind" for i, (c, t) in enumerate(STORE_COLUMNS))

CORRELATION_MATRIX_SQUARE = (
    "SELECT col_a AS column_name, "
    + ", ".join(f"max(r) FILTER (WHERE col_b = '{c}') AS {c}" for c in NUMERIC)
    + f" FROM ({CORRELATION_PAIRS}) GROUP BY col_a")

_DISTINCT_EXAMINED = _union(
    f"SELECT '{c}' AS column_name, 'distinct' AS section, 1 AS pos, NULL::VARCHAR AS value, "
    f"count(DISTINCT {c}) AS n FROM store_extract" for c in EXAMINED)

CATEGORICAL_REPORT = f"""
{_DISTINCT_EXAMINED}
UNION ALL SELECT column_name, 'first', pos, value, NULL FROM ({FIRST_DISTINCT_VALUES})
UNION ALL SELECT column_name, 'top', rank, value, n FROM ({TOP_VALUES})
UNION ALL SELECT column_name, 'bottom', rank, value, n FROM ({BOTTOM_VALUES})
"""

_DOMAIN_PARTS = _union(
    f"SELECT '{c}' AS column_name, 'domain' AS check_kind, list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) AS allowed, "
    f"NULL::DOUBLE AS lower, NULL::DOUBLE AS upper FROM store_extract HAVING count(DISTINCT {c}) BETWEEN 1 AND 20"
    for c in TEXT)
_RANGE_PARTS = _union(
    f"SELECT '{c}' AS column_name, 'range' AS check_kind, NULL::VARCHAR[] AS allowed, min(x) AS lower, "
    f"max(x) AS upper FROM (SELECT {c}::DOUBLE AS x FROM store_extract WHERE ({_value(c)}) IS NOT NULL "
    f"AND lower({c}::VARCHAR) NOT LIKE '%inf%') HAVING count(x) > 0" for c in NUMERIC)
_REQUIRED_PARTS = _union(
    f"SELECT '{c}' AS column_name, 'required' AS check_kind, NULL::VARCHAR[] AS allowed, NULL::DOUBLE AS lower, "
    f"NULL::DOUBLE AS upper FROM store_extract HAVING count({_value(c)}) = count(*)" for c, _ in STORE_COLUMNS)

SUGGEST_CONTRACT_RULES = f"{_DOMAIN_PARTS}\nUNION ALL\n{_RANGE_PARTS}\nUNION ALL\n{_REQUIRED_PARTS}"


def _dependency_sql(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS determinant, '{b}' AS dependent, coalesce(sum(n), 0)::BIGINT AS n, "
            f"count(*) AS determinant_values, sum(top) / sum(n) AS strength FROM (SELECT sum(c) AS n, max(c) AS top "
            f"FROM (SELECT {_value(a)} AS a, {_value(b)} AS b, count(*) AS c FROM store_extract GROUP BY ALL) "
            f"WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a)")


FUNCTIONAL_DEPENDENCIES = _union(_dependency_sql(a, b) for a, _ in STORE_COLUMNS for b, _ in STORE_COLUMNS if a != b)
