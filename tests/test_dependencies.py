"""How far columns determine each other, where some columns never repeat a value."""

from tablegate.operators.dependencies import columns_without_repeats, dependency_strengths

# made-up rows: number and code never repeat a value, code is missing twice, empty has no value, almost repeats one
ROWS = [(n, None if n in (3, 4) else f"c{n}", "ab"[n % 2], None, max(n, 1)) for n in range(40)]
COLUMNS = ["number", "code", "kind", "empty", "almost"]


def expected(x, y):
    pairs = [(r[x], r[y]) for r in ROWS if r[x] is not None and r[y] is not None]
    values = {a for a, _ in pairs}
    top = sum(max(pairs.count((a, b)) for b in {b for c, b in pairs if c == a}) for a in values)
    return len(pairs), len(values), top / len(pairs) if pairs else None


def test_columns_without_repeats_are_found_and_give_the_same_strengths(spark):
    df = spark.createDataFrame(ROWS, "number long, code string, kind string, empty string, almost long")
    assert columns_without_repeats(df, COLUMNS) == [0, 1]
    got = {(r.determinant, r.dependent): (r.n, r.determinant_values, r.strength) for r in dependency_strengths(df).collect()}
    assert got == {(a, b): expected(x, y) for x, a in enumerate(COLUMNS) for y, b in enumerate(COLUMNS) if x != y}
