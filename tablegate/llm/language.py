"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes, counted on a sample of labelled
texts.  A byte is predicted from the longest context that the tree holds; where that context has
not seen the byte, an escape probability leads to the next shorter one.  The negative logarithms
of these probabilities add up to the text's exact code length, and the language with the
shortest code wins.  The statistics are frozen after counting, so every byte's cost is looked up
in one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.sources.tables import table_path

SAMPLE = 400         # labelled texts per language that the trees are counted on, about
SYMBOLS = 160        # most frequent byte values that are told apart; the others share one symbol
CELLS = 1 << 22      # size limit of the cost table: contexts x symbols x languages
UNDETERMINED = "und"
PIECE = 1 << 20      # bytes scored at a time


@dataclass
class Trees:
    """Frozen statistics: `costs` has the bits of each symbol by context and language."""

    languages: list[str]
    symbol: np.ndarray   # by byte value
    context: np.ndarray  # row of the longest known context, by the three symbols before a byte
    costs: np.ndarray    # (context, symbol), language

    @classmethod
    def count(cls, texts: dict[str, list[str]]) -> Trees:
        if not texts:
            return cls([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
        languages = sorted(texts)
        data = {lang: np.frombuffer("".join("\n" + t for t in texts[lang]).encode(), np.uint8) for lang in languages}
        seen = sum((np.bincount(d, minlength=256) for d in data.values()), np.zeros(256, np.int64))
        common = np.argsort(-seen, kind="stable")[:SYMBOLS]
        common = common[seen[common] > 0]
        symbol = np.zeros(256, np.int64)
        symbol[common] = np.arange(1, len(common) + 1)
        size, many = len(common) + 1, len(languages)
        streams = [np.r_[[symbol[10]] * 3, symbol[data[lang]]] for lang in languages]

        def contexts(order: int, s: np.ndarray) -> np.ndarray:
            code = np.zeros(len(s) - 3, np.int64)
            for back in range(order, 0, -1):
                code = code * size + s[3 - back:len(s) - back]
            return code

        costs = np.full((1, size, many), 8.0)  # without any context, all bytes are equally likely
        context = np.zeros(1, np.int64)
        for order in range(4):
            codes = [contexts(order, s) for s in streams]
            known, counts = np.unique(np.concatenate(codes), return_counts=True)
            room = CELLS // (4 * size * many) if order < 3 else max(0, CELLS // (size * many) - len(costs))
            known = np.sort(known[np.argsort(-counts, kind="stable")[:room]])
            table = np.zeros((len(known), size, many))
            for lang, (code, s) in enumerate(zip(codes, streams)):
                row = np.searchsorted(known, code).clip(max=max(len(known) - 1, 0))
                held = known[row] == code if len(known) else np.zeros(len(code), bool)
                cells = row[held] * size + s[3:][held]
                table[:, :, lang] = np.bincount(cells, minlength=len(known) * size).reshape(-1, size)
            # a context's shorter form is its code without the earliest symbol
            shorter = costs[context[known % size ** max(order - 1, 0)]]
            total, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                found = -np.log2(table / (total + kinds))
                escaped = shorter - np.where(total > 0, np.log2(kinds / (total + kinds)), 0.0)
            context = context[np.arange(size ** order) % size ** max(order - 1, 0)]
            context[known] = len(costs) + np.arange(len(known))
            costs = np.concatenate([costs, np.where(table > 0, found, escaped)])
        return cls(languages, symbol, context.astype(np.int32), costs.reshape(-1, many).astype(np.float32))

    def bits(self, text: str) -> np.ndarray:
        """The text's code length under each language."""
        size = len(self.costs) // (1 + int(self.context.max(initial=0)))
        s = self.symbol[np.frombuffer(("\n\n\n" + text).encode(), np.uint8)]
        total = np.zeros(len(self.languages))
        for start in range(3, len(s), PIECE):
            end = min(start + PIECE, len(s))
            code = (s[start - 3:end - 3] * size + s[start - 2:end - 2]) * size + s[start - 1:end - 1]
            total += self.costs[self.context[code] * np.int64(size) + s[start:end]].sum(0, dtype=np.float64)
        return total


def learn(texts: DataFrame, text: str = "text", language: str = "lang") -> Trees:
    """Count context trees on about SAMPLE different texts of every language, picked by a hash of the text.

    Copies of a text count once.  Rows without text or language are left out.
    """
    known = texts.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang")).where("text <> '' AND lang IS NOT NULL")
    shares = {r.lang: SAMPLE / r.texts for r in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not shares:
        return Trees.count({})
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.try_element_at(share, F.col("lang")) * 1_000_000).distinct()
    found: dict[str, list[str]] = {}
    for row in sorted(picked.collect()):
        found.setdefault(row.lang, []).append(row.text)
    return Trees.count(found)


def identify(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Add columns lang_pred, score and bits_per_byte to the documents.

    `score` is the language's share of probability among all learned ones, from 0 to 1;
    `bits_per_byte` is the text's code length under it, high for texts in none of them.  A text
    that is null or has no letter is `und` with score 0, as is every text if no language was
    learned.  Ties go to the first language in alphabetical order.  Columns that already have
    these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = model.value

        def one(value: str | None) -> tuple[str, float, float | None]:
            if not known.languages or not value or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, None
            bits = known.bits(value)
            best = int(bits.argmin())
            return known.languages[best], float(1 / np.exp2(bits[best] - bits).sum()), float(bits[best] / len(value.encode()))

        for values in batches:
            yield pd.DataFrame([one(v) for v in values], columns=["lang_pred", "score", "bits_per_byte"])

    found = docs.withColumn("_found", scored(F.col(f"`{text}`")))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("lang_pred", "score", "bits_per_byte")}).drop("_found")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from the four fifths of the documents not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(table_path(tables, "documents"))
    trees = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")
