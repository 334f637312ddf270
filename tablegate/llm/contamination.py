"""Benchmark passages in documents, found by winnowing.

Every run of ten words of a benchmark item is a window.  A window is filed under its
fingerprint: the smallest hash among its runs of five words.  Equal windows have equal
fingerprints wherever they stand, so a document that repeats one always shows its
fingerprint, while neighbouring windows mostly share theirs and leave few to look up.  Only
where a document shows a fingerprint of the benchmark are its words compared.

An item of fewer than ten words is a single window of all its words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.session import new_work_dir
from tablegate.sources.tables import table_path

WINDOW = 10   # words that must agree
GRAM = 5      # words hashed together
BLOCK = 1024  # windows of a text that are looked up together

_BREAKS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text: ASCII letters in lower case, digits and everything beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, _CAPITALS + _BREAKS, _CAPITALS.lower() + " " * len(_BREAKS)), " "), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _runs(values: Column, length: int, body: Callable[[Column], Column]) -> Column:
    """`body` for the place of every run of `length` values; none if there are fewer."""
    last = F.size(values) - length
    return F.transform(F.slice(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), F.lit(1), F.greatest(last + 1, F.lit(0))), body)


def _fingerprints(text_words: Column, length: int) -> Column:
    """The fingerprint of every window of `length` words, in order."""
    gram = min(length, GRAM)
    of_window = length - gram + 1
    near = lambda values, i, n: [F.get(values, i + k) for k in range(n)]
    grams = lambda hashes: _runs(hashes, gram, lambda i: F.xxhash64(*near(hashes, i, gram)))
    smallest = lambda hashes: _runs(hashes, of_window, lambda i: F.least(*near(hashes, i, of_window))) if of_window > 1 else hashes
    return _let(F.transform(text_words, lambda w: F.xxhash64(w)), lambda hashes: _let(grams(hashes), smallest))


def _block(text_words: Column, number: Column, length: int) -> Column:
    """The words under the windows of `length` words that start in block `number` of a text."""
    return F.slice(text_words, number * BLOCK + 1, F.lit(BLOCK + length - 1))


def _written(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a table in the shared folder, whose size tells Spark whether to broadcast it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _item_windows(cut: DataFrame, lengths: list[int]) -> DataFrame:
    """(print, window, length, items, held_by): every different window and the ids of the items that hold it."""
    def of_length(length: int) -> DataFrame:
        window = lambda x, prints: _runs(x, length, lambda i: F.struct(
            F.get(prints, i).alias("print"), F.array_join(F.slice(x, i + 1, length), " ").alias("window")))
        listed = _let(F.struct("words", _fingerprints(F.col("words"), length).alias("prints")), lambda x: window(x["words"], x["prints"]))
        return cut.where(F.col("length") == length).select("item", F.inline(listed), "length")

    every = reduce(DataFrame.unionAll, map(of_length, lengths))
    held = every.groupBy("print", "window", "length").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return held.withColumn("held_by", F.md5(F.to_json("items")))


def benchmark_passages(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, n_words, spans, items) for every row of `docs`.

    `spans` lists the stretches of words that windows of `items` cover, as the numbers of their
    first and last words from 0 on; `items` lists the ids, as text in order, of the items that
    hold one of these windows.  Both are empty for a clean text.  Null and empty texts have no
    words; items without words match nothing.  Repeated documents each get the result.  An item
    without an id is matched like any other but not listed; rows that share an id are one item.
    """
    cut_items = items.select(F.col(f"`{item_id}`").cast("string").alias("item"), words(F.col(f"`{item_text}`")).alias("words")) \
        .withColumn("length", F.least(F.size("words"), F.lit(WINDOW))).where("length > 0")
    lengths = [r.length for r in cut_items.select("length").distinct().collect()] or [WINDOW]  # ten values at most
    windows = _written(_item_windows(cut_items, lengths), "benchmark-windows")
    known = _written(windows.select("print").distinct(), "benchmark-fingerprints")
    value = F.col(f"`{text}`")
    keyed = docs.select(F.col(f"`{id}`").alias("id"), value.alias("text"), F.xxhash64(value).alias("hash"))

    # where texts show a fingerprint of the benchmark
    def shown(x: Column) -> Column:
        prints = lambda block: F.array_distinct(F.concat(*(_fingerprints(_block(x, block, n), n) for n in lengths)))
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / BLOCK).cast("int")),
                           lambda block: F.struct(block.alias("block"), prints(block).alias("prints")))

    listed = keyed.select("id", "hash", F.inline(_let(words(F.col("text")), shown)))
    hits = listed.select("id", "hash", "block", F.explode("prints").alias("print")).join(known, "print", "left_semi")
    blocks = hits.groupBy("id", "hash", "block").agg(F.collect_set("print").alias("prints"))
    suspects = _written(blocks.groupBy(F.col("id").alias("_id"), F.col("hash").alias("_hash"))
                        .agg(F.collect_list(F.struct("block", "prints")).alias("hits")), "benchmark-suspects")

    # the windows there, to be compared word by word
    def candidates(x: Column, hits: Column) -> Column:
        def of_block(hit: Column, length: int) -> Column:
            near = F.struct(_block(x, hit["block"], length).alias("words"), hit["prints"].alias("wanted"), hit["block"].alias("block"))
            found = lambda b: _let(_fingerprints(b["words"], length), lambda prints: F.filter(
                _runs(b["words"], length, lambda i: F.when(F.array_contains(b["wanted"], F.get(prints, i)), F.struct(
                    (b["block"] * BLOCK + i).alias("start"), F.array_join(F.slice(b["words"], i + 1, length), " ").alias("window")))),
                lambda c: c.isNotNull()))
            return _let(near, found)
        return F.flatten(F.transform(hits, lambda hit: F.concat(*(of_block(hit, n) for n in lengths))))

    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))
    both = F.struct(words(F.col("text")).alias("words"), F.col("hits").alias("hits"))
    cut = _let(both, lambda x: F.struct(
        F.greatest(F.size(x["words"]), F.lit(0)).cast("long").alias("n_words"),
        F.when(x["hits"].isNotNull(), candidates(x["words"], x["hits"])).alias("candidates")))
    checked = _written(keyed.join(suspects, same, "left").select(
        "id", F.monotonically_increasing_id().alias("row"), cut.alias("cut")).select("id", "row", "cut.*"), "benchmark-candidates")

    equal = checked.select("row", F.inline("candidates")).join(windows.select("window", "length", "held_by"), "window")
    found = equal.groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("length") - 1)))).alias("covered"),
        F.sort_array(F.collect_set("held_by")).alias("holders"))
    # documents with the same holders have the same items, which are put together once
    holders = windows.select("held_by", "items").distinct()
    named = (found.select("holders").distinct().select("holders", F.explode("holders").alias("held_by")).join(holders, "held_by")
             .groupBy("holders").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    edges = lambda step: F.array_sort(F.array_except("covered", F.transform("covered", lambda at: at + step)))
    spans = F.arrays_zip(edges(1).alias("first"), edges(-1).alias("last"))
    results = found.join(named, "holders").select("row", spans.alias("spans"), "items")
    return checked.join(results, "row", "left").select(
        F.col("id").alias(id), "n_words",
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words, how many of them repeat the benchmark, and the items concerned."""
    found = benchmark_passages(spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
