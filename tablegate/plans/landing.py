"""Jobs over delivered CSV files (``landed_files``: file_key, landed_at, body).

Each delivery is one file; its body is parsed in the JVM (``sources.csv_text``),
named by position after the contract, conformed and judged like the order
lines.  A file whose header does not have exactly the contract's width fails,
as renaming its columns by position would, and yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.contract import Contract, load_contract
from tablegate.functions.conversions import BIGINT_TEXT, is_double_text, trim_blanks
from tablegate.operators.audit import MISSING_TOKENS
from tablegate.operators.conform import conform
from tablegate.operators.judge import with_zone
from tablegate.operators.zones import read_zones, write_zones
from tablegate.session import new_work_dir
from tablegate.sources.csv_text import data_records, parse_bodies, shape_counts
from tablegate.sources.tables import read_table

FILE_META = ("file_key", "landed_at")


def landed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "landed_files")


def parsed_files(files: DataFrame, body: str = "body", keep=FILE_META) -> DataFrame:
    return parse_bodies(files, body, keep)


def file_records(files: DataFrame, contract: Contract, keep=FILE_META, body: str = "body",
                 require_header: bool = True) -> DataFrame:
    """Data records of every file, fields named by position; with ``require_header`` only files
    whose header has exactly the contract's width."""
    parsed = parsed_files(files, body, keep)
    if require_header:
        parsed = parsed.where(F.col("header_fields") == F.lit(len(contract.fields)))
    return data_records(parsed, keep, contract.names)


def judged_files(files: DataFrame, contract: Contract, keep=FILE_META, body: str = "body") -> DataFrame:
    """Conformed and zoned records of every file with a valid header."""
    recs = file_records(files, contract, keep, body).drop("record_no", "field_count")
    return with_zone(conform(recs, contract, keep=keep), contract, "reject")


def raw_csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """All-text records of every delivery, the first fields named by position, with field_count."""
    contract = load_contract(spark, tables)
    recs = file_records(landed(spark, tables), contract, require_header=False)
    return recs.select(*FILE_META, *contract.names, F.col("field_count").cast("int").alias("field_count"))


def malformed_csv_records(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivery: header width and counts of records shorter or longer than the contract."""
    contract = load_contract(spark, tables)
    return shape_counts(parsed_files(landed(spark, tables)), FILE_META, len(contract.fields))


def inferred_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """Type each column as an exploratory reader would: bigint, else double, else boolean, else
    string, after the missing-value tokens become NULL; a column with no value left is double.
    Columns are named as in the header of the earliest delivery."""
    contract = load_contract(spark, tables)
    width = len(contract.fields)
    parsed = parsed_files(landed(spark, tables)).where(F.col("header_fields") == F.lit(width))
    names = [f"_c{i}" for i in range(width)]
    recs = data_records(parsed, FILE_META, names)
    aggs = []
    for i, c in enumerate(names):
        v = F.when(~F.col(c).isin(list(MISSING_TOKENS)), F.col(c))
        t = trim_blanks(v)
        fits_bigint = t.rlike(BIGINT_TEXT) & t.try_cast("bigint").isNotNull()
        aggs += [F.count(v).alias(f"_n{i}"),
                 F.count_if(v.isNotNull() & ~fits_bigint).alias(f"_nb{i}"),
                 F.count_if(v.isNotNull() & ~is_double_text(v)).alias(f"_nd{i}"),
                 F.count_if(v.isNotNull() & ~v.isin("true", "false")).alias(f"_nl{i}")]
    row = recs.agg(*aggs)
    kind = [F.when(F.col(f"_n{i}") == 0, F.lit("double"))
            .when(F.col(f"_nb{i}") == 0, F.lit("bigint"))
            .when(F.col(f"_nd{i}") == 0, F.lit("double"))
            .when(F.col(f"_nl{i}") == 0, F.lit("boolean"))
            .otherwise(F.lit("string")) for i in range(width)]
    types = row.select(F.inline(F.array(*[F.struct(F.lit(i + 1).alias("pos"), k.alias("inferred_type"))
                                          for i, k in enumerate(kind)])))
    headers = (parsed.select("landed_at", "file_key", F.posexplode("header").alias("_p", "column_name"))
               .groupBy("_p").agg(F.min_by(F.coalesce("column_name", F.lit("")), F.struct("landed_at", "file_key"))
                                  .alias("column_name"))
               .select((F.col("_p") + 1).alias("pos"), "column_name"))
    return headers.join(types, "pos").select("column_name", "pos", "inferred_type")


def cleanse_files(judged: DataFrame, root: str) -> DataFrame:
    """Write each delivery's accepted and rejected rows (zones partitioned by file) and read back."""
    schema = StructType([f for f in judged.schema.fields if f.name != "zone"])
    write_zones(judged, root, key="file_key")
    return read_zones(judged.sparkSession, root, schema)


def cleanse_landed_file(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    rows = judged_files(landed(spark, tables), contract)
    out = cleanse_files(rows, new_work_dir(spark, "landed"))
    return out.select(*FILE_META, *contract.names, "zone")
