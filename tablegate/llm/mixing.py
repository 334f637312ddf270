"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix repeats it.  Among all rates that meet the word
target of each source and keep the average length of its documents, entropy balancing takes
those closest to one, which are exponentials of a linear function of the document's size.  The
function's coefficients minimise a convex dual, solved by Newton's method; each iteration sums
over all documents.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.llm.components import saved
from tablegate.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3   # at most so many words are taken for each word of a source, and of a document
SALTS = 256      # parts in which documents of one source and size are numbered
TOLERANCE = 1e-10


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Words to take from each source: shares of all words by weight, at most MAX_COPIES times its size.

    Sources in code-point order, null last, take the weights in turn; what one cannot give is
    shared out again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    while left := [s for s in order if s not in out]:
        rest, shares = sum(sizes.values()) - sum(out.values()), sum(weight[s] for s in left)
        given = {s: rest * weight[s] / shares for s in left}
        over = {s: float(MAX_COPIES * sizes[s]) for s in left if given[s] > MAX_COPIES * sizes[s]}
        out |= over or given
    return out


def _balance(groups: DataFrame, aims: pd.DataFrame) -> pd.DataFrame:
    """Coefficients a, b per source so that rates exp(a + b * size / mean) meet its words and documents."""
    spark = groups.sparkSession
    aims = aims[aims.target > 0].assign(a=0.0, b=0.0)
    while True:
        found = groups.join(F.broadcast(spark.createDataFrame(aims[["key", "mean", "a", "b"]])), "key")
        x = F.col("size") / F.col("mean")
        rate = F.col("n") * F.exp(F.col("a") + F.col("b") * x)
        sums = found.groupBy("key").agg(*(F.sum(rate * f).alias(c) for c, f in (("s0", F.lit(1)), ("s1", x), ("s2", x * x)))).toPandas()
        at = aims.merge(sums, on="key")
        gap0, gap1 = at.target / at["mean"] - at.s0, at.target / at["mean"] - at.s1
        if max(gap0.abs().max(), gap1.abs().max()) <= TOLERANCE * at.s0.max():
            return aims
        # a source whose documents are all of one size has a singular Hessian; the tilt b is then left alone
        spread = at.s0 * at.s2 - at.s1 ** 2
        plain = spread <= 1e-9 * at.s0 * at.s2
        spread = spread.where(~plain, 1.0)
        step0 = ((at.s2 * gap0 - at.s1 * gap1) / spread).where(~plain, gap0 / at.s0)
        step1 = ((at.s0 * gap1 - at.s1 * gap0) / spread).where(~plain, 0.0)
        aims = at.assign(a=at.a + step0.clip(-2, 2), b=at.b + step1.clip(-2, 2))[aims.columns]


def _whole_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """Copies for all documents of each size of one source, from the largest size down.

    A document's copies are its rate rounded up or down; what this leaves over or short in
    words is carried to the next size.
    """
    sizes = sizes.sort_values("size", ascending=False)
    out, carry = [], 0.0
    for size, n, rate in zip(sizes["size"].tolist(), sizes.n.tolist(), sizes.rate.tolist()):
        want = n * rate + carry / max(size, 1)
        copies = min(max(round(want), n * math.floor(rate)), n * min(math.ceil(rate), MAX_COPIES))
        carry = (want - copies) * size if size else carry
        out.append(copies)
    return pd.DataFrame({"key": sizes.key, "size": sizes["size"], "copies": out})


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(id, source, size, source_size, target, copies) of every document.

    The mix has as many words as the documents.  A null text has size zero; texts without words
    are taken at their source's rate.  Null is a source of its own.  The same rows give the same
    mix; rows equal in id, source and size may swap their copies.  The sources' totals, one row
    each, go through the driver; everything else stays distributed.
    """
    source_of = F.col(f"`{source}`")
    measured = saved(docs.select(
        F.col(f"`{id}`").alias("id"), source_of.alias("source"), F.coalesce(F.concat(F.lit("="), source_of.cast("string")), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS))))
    parts = saved(measured.groupBy("key", "size", "salt").agg(F.count("*").alias("n")))
    groups = parts.groupBy("key", "size").agg(F.sum("n").alias("n"))
    totals = groups.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("docs")).toPandas()
    aims = targets({k[1:] if k else None: int(n) for k, n in zip(totals.key, totals.source_size)})
    totals["target"] = [float(aims[k[1:] if k else None]) for k in totals.key]
    totals["mean"] = totals.source_size / totals.docs
    solved = _balance(groups, totals) if (totals.target > 0).any() else totals.assign(a=0.0, b=0.0)[:0]
    table = totals[["key", "source_size", "target", "mean"]].merge(solved[["key", "a", "b"]], on="key", how="left").fillna({"a": -1e9, "b": 0.0})
    spark = docs.sparkSession
    sources = spark.createDataFrame(table, "key string, source_size long, target double, mean double, a double, b double")
    tilt = F.exp(F.col("a") + F.col("b") * F.when(F.col("mean") > 0, F.col("size") / F.col("mean")).otherwise(0.0))
    rates = groups.join(F.broadcast(sources), "key").select("key", "size", "n", F.round(tilt, 9).alias("rate"))
    copies = rates.groupBy("key").applyInPandas(_whole_copies, "key string, size long, copies long")

    across = Window.partitionBy("key", "size")
    offsets = parts.select("key", "size", "salt", F.sum("n").over(across).alias("n"),
                           (F.sum("n").over(across.orderBy("salt")) - F.col("n")).alias("before"))
    shares = offsets.join(copies, ["key", "size"])
    within = Window.partitionBy("key", "size", "salt").orderBy("id")
    place = F.col("before") + F.row_number().over(within)
    extra = (F.col("place") <= F.col("copies") % F.col("n")).cast("long")
    placed = (measured.join(shares, ["key", "size", "salt"]).withColumn("place", place)
              .withColumn("copies", F.expr("copies div n") + extra))
    return placed.join(F.broadcast(sources), "key").select("id", "source", "size", "source_size", "target", "copies")


def repeat_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents as the mix takes them: each row as often as it has copies, none at all if zero.

    Rows that are equal in id and source share the largest number of copies among them.
    """
    copies = (mix(docs, id, text, source).groupBy(F.col("id").alias("_id"), F.col("source").alias("_source"))
              .agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0"))
    same = F.col(f"`{id}`").eqNullSafe(F.col("_id")) & F.col(f"`{source}`").eqNullSafe(F.col("_source"))
    return (docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words the mix takes of it."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text", "source")
    return mix(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                            (F.col("copies") * F.col("size")).alias("taken"))
