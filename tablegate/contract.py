"""Declared layout and row rules of a raw table.

A contract is plain data: the ordered fields of a CSV export (name, header,
type, date format) and the named rules every conformed row is checked
against.  It is read from two small catalog tables, ``field_specs`` and
``rule_catalog``, so that no operator hard-codes the order-line layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from tablegate.sources.tables import read_table

# Catalog tables describe a layout, not data; they never grow with the data.
# Anything larger than this is a wrong input, not a contract.
MAX_CATALOG_ROWS = 10_000

DATA_TYPES = ("int", "bigint", "double", "date", "string")
CHECK_KINDS = ("format", "required", "domain", "range")


@dataclass(frozen=True)
class Field:
    position: int
    name: str
    header: str
    data_type: str
    date_format: Optional[str] = None


@dataclass(frozen=True)
class Rule:
    rule_id: str
    seq: int
    column: str
    kind: str
    pattern: Optional[str] = None
    allowed: tuple = ()
    lower: Optional[float] = None
    upper: Optional[float] = None
    enforced: bool = True


@dataclass(frozen=True)
class Contract:
    fields: tuple
    rules: tuple = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def enforced(self) -> list[Rule]:
        return [r for r in self.rules if r.enforced]

    @property
    def noted(self) -> list[Rule]:
        return [r for r in self.rules if not r.enforced]


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CATALOG_ROWS} rows; it is not a catalog table")
    return rows


def contract_from_frames(field_specs: DataFrame, rule_catalog: Optional[DataFrame] = None) -> Contract:
    """Build a contract from the two catalog tables (bounded in size, checked)."""
    fields = []
    for r in _bounded_rows(field_specs, "field_specs"):
        if r["data_type"] not in DATA_TYPES:
            raise ValueError(f"unknown data_type {r['data_type']!r} for {r['column_name']}")
        fields.append(Field(int(r["position"]), r["column_name"], r["csv_header"], r["data_type"],
                            r["date_format"]))
    fields.sort(key=lambda f: f.position)
    if [f.position for f in fields] != list(range(1, len(fields) + 1)):
        raise ValueError("field_specs positions must run 1..n without gaps")
    rules = []
    if rule_catalog is not None:
        for r in _bounded_rows(rule_catalog, "rule_catalog"):
            if r["check_kind"] not in CHECK_KINDS:
                raise ValueError(f"unknown check_kind {r['check_kind']!r} in {r['rule_id']}")
            rules.append(Rule(r["rule_id"], int(r["seq"]), r["column_name"], r["check_kind"], r["pattern"],
                              tuple(r["allowed"] or ()), r["lower"], r["upper"], bool(r["enforced"])))
    rules.sort(key=lambda r: r.seq)
    names = {f.name for f in fields}
    for r in rules:
        if r.column not in names:
            raise ValueError(f"rule {r.rule_id} names unknown column {r.column}")
    return Contract(tuple(fields), tuple(rules))


_LOADED: dict = {}


def _version(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(p)
    return (st.getModificationTime(), int(fs.getContentSummary(p).getLength()))


def load_contract(spark: SparkSession, tables: str) -> Contract:
    """Read ``field_specs`` and ``rule_catalog`` from a folder of Parquet tables.

    The contract is kept per catalog version (modification time and size of both tables),
    so jobs of one application read the catalogs once until they change.
    """
    from tablegate.sources.tables import table_path
    key = (spark.sparkContext.applicationId, tables,
           _version(spark, table_path(tables, "field_specs")), _version(spark, table_path(tables, "rule_catalog")))
    if key not in _LOADED:
        _LOADED[key] = contract_from_frames(read_table(spark, tables, "field_specs"),
                                            read_table(spark, tables, "rule_catalog"))
    return _LOADED[key]
