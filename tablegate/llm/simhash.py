"""Near copies by SimHash, found through multi-index hashing.

A fingerprint has 64 bits, cut into two segments of 32.  Of two fingerprints that differ in at
most two bits, either the low segments differ in at most one bit or the high segments are
equal.  So every fingerprint is stored under both its segments, and searched by the small
Hamming ball around its low segment; each match is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.components import connected_components, saved
from tablegate.sources.tables import table_path

MAX_BITS = 2   # fingerprints link if they differ in at most this many bits
CROWDED = 100  # fingerprints under one segment value beyond which they are not compared pair by pair


def fingerprint(text: str | None, shingle: int) -> int:
    """The bits set in more than half of the text's shingle hashes, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII blanks separate
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # bits of a bounded number of shingles at a time
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(docs: DataFrame, text: str, shingle: int) -> Column:
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return hashed(F.col(f"`{text}`"))


def _links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids that connect all of `prints` (bits, id) within MAX_BITS of each other."""
    low, high = F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("bits", 32)
    entry = lambda segment, key, own: F.struct(F.lit(segment).alias("segment"), key.alias("key"), F.lit(own).alias("own"))
    # of two segments that differ in one bit, one becomes the other when that bit is cleared
    ball = F.transform(F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: F.getbit(low, i) == 1),
                       lambda i: entry(0, low - F.call_function("shiftleft", F.lit(1).cast("long"), i), False))
    entries = prints.select("bits", "id", F.inline(F.concat(
        F.array(entry(0, low, True), entry(1, high, True)), ball)))
    crowded = entries.where("own").groupBy("segment", "key").count().where(F.col("count") > CROWDED).drop("count")
    crowded = saved(crowded)

    sparse = entries.join(crowded, ["segment", "key"], "left_anti")
    stored = sparse.where("own").select("segment", "key", F.col("bits").alias("other"), F.col("id").alias("a"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= MAX_BITS
    found = (stored.join(sparse, (stored.segment == sparse.segment) & (stored["key"] == sparse["key"])
                         & (F.col("a") != F.col("id")) & near).select("a", F.col("id").alias("b")))

    # Two fingerprints differ in at most two bits exactly if some third one is within one bit of
    # both.  Joining every member to the first one around each such centre connects the same
    # fingerprints as comparing all pairs would, with 65 rows for each of them.
    members = entries.join(crowded, ["segment", "key"], "left_semi").select("bits", "id").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("bits").bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    around = members.select("id", F.explode(F.concat(F.array("bits"), flips)).alias("centre"))
    first = around.groupBy("centre").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = around.join(first, "centre").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return found.union(met)


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(id, bits, component): every document's fingerprint and the smallest id it is linked to.

    Links chain: a component holds all documents that a series of near copies connects.  A text
    with fewer words than `shingle` is one shingle; null, empty and blank texts have fingerprint
    zero and are linked like any other.  Repeated rows give repeated results.  A document
    without an id links to nothing and gets the component of its equals, or null.
    """
    hashed = saved(docs.select(F.col(f"`{id}`").alias("id"), _fingerprints(docs, text, shingle).alias("bits")))
    prints = saved(hashed.groupBy("bits").agg(F.min("id").alias("id")))
    roots = connected_components(_links(prints.where("id IS NOT NULL")))
    named = prints.join(roots, F.col("id") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "id").alias("component"))
    return hashed.join(named, "bits").select("id", "bits", "component")


def first_of_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id."""
    kept = near_copies(docs, id, text, shingle).where("id <=> component").select(F.col("id").alias("_kept")).distinct()
    return docs.join(kept, F.col(f"`{id}`").eqNullSafe(F.col("_kept")), "left_semi")


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and the first document of its group."""
    found = near_copies(spark.read.parquet(table_path(tables, "documents")))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
