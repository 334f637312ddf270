"""Removal of repeated lines by overlapping windows of three lines.

Every three consecutive lines form a window.  Windows that occur more than once anywhere keep
their first occurrence; the lines that later occurrences cover are removed.  An occurrence that
overlaps the first one, as in a line repeated many times, loses only what lies behind it.  Single
lines that merely recur, such as a heading, stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.components import saved
from tablegate.sources.tables import table_path

WINDOW = 3  # lines


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _windows(text: Column) -> Column:
    """The windows of a text: two 64-bit hashes, and the first and last line covered.

    Blanks around a line and blank lines don't count, so that a copy is found despite them.
    """
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(F.translate(line, "\t\r", "  ")).alias("line")))
    full = F.filter(lines, lambda x: x["line"] != "")

    def window(x: Column, i: Column) -> Column:
        three = [F.get(x, i + k)["line"] for k in range(WINDOW)]
        return F.struct(F.xxhash64(*three).alias("h1"), F.xxhash64(F.lit("second"), *three).alias("h2"),
                        F.get(x, i)["at"].alias("start"), F.get(x, i + (WINDOW - 1))["at"].alias("end"))

    last = lambda x: F.size(x) - WINDOW
    return _let(full, lambda x: F.when(last(x) >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last(x), F.lit(0))),
                                                                 lambda i: window(x, i))))


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text",
                          removed: str = "lines_removed") -> DataFrame:
    """The documents with `text` rid of later occurrences of repeated windows, and column `removed`.

    Occurrences are ordered by id, then by place in the text.  What a document keeps is joined
    by line breaks as before.  Null and empty texts and texts of fewer than three lines that
    hold anything stay as they are.  Rows that are equal in id and text count as one document.
    A column that already has the name `removed` is replaced.
    """
    value, lines = F.col(f"`{text}`"), [c for c in docs.columns if c != removed]
    key = [F.col(f"`{id}`").alias("_id"), F.xxhash64(value).alias("_hash")]
    windows = docs.select(*key, F.inline(_windows(value)))
    place = F.struct("_id", "_hash", "start", "end")
    # saved, so that the join deals out both sides afresh and can split a window that many documents hold
    first = saved(windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last"))
    same = F.col("_id").eqNullSafe(F.col("first._id")) & F.col("_hash").eqNullSafe(F.col("first._hash"))
    behind = F.when(same, F.greatest("start", F.col("first.end") + 1)).otherwise(F.col("start"))
    later = windows.join(first, ["h1", "h2"]).where(place > F.col("first")).withColumn("start", behind)
    covered = (later.groupBy("_id", "_hash").agg(F.flatten(F.collect_list(F.sequence("start", "end"))).alias("_covered"))
               .withColumnsRenamed({"_id": "_doc", "_hash": "_text"}))

    def kept(x: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(x["lines"]) - 1), x["covered"])
        return F.struct(F.array_join(F.transform(places, lambda i: F.get(x["lines"], i)), "\n").alias("text"),
                        (F.size(x["lines"]) - F.size(places)).alias("removed"))

    both = F.struct(F.split(value, "\n").alias("lines"), F.col("_covered").alias("covered"))
    joined = docs.join(covered, F.col(f"`{id}`").eqNullSafe(F.col("_doc")) & (F.xxhash64(value) == F.col("_text")), "left")
    done = joined.select(*(F.col(f"`{c}`") for c in lines), F.when(F.col("_covered").isNotNull(), _let(both, kept)).alias("_kept"))
    return done.select(*(F.coalesce("_kept.text", value).alias(c) if c == text else F.col(f"`{c}`") for c in lines),
                       F.coalesce("_kept.removed", F.lit(0)).alias(removed))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without repeated passages of lines, and how many lines went."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return remove_repeated_lines(docs)
