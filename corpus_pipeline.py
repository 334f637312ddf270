"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, and is written as Parquet before the
next one reads it.  All columns of the documents pass through, whatever their names; only the last
stage adds columns, which replace those of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm import bpe, language, lines, mixing, simhash
from tablegate.llm.vocabulary import tokenizer_file
from tablegate.session import new_work_dir
from tablegate.sources.tables import table_path

MAX_BITS_PER_BYTE = 6.0  # a text that costs more under every learned language is in none of them


def unused_name(docs: DataFrame, name: str) -> str:
    """`name`, with underscores before it until the documents have no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus names; null texts and those without letters go, too.

    If no document names its language, none is known and all documents go.
    """
    results = {"lang_pred", "score", "bits_per_byte"}
    aside = {c: unused_name(docs, f"own_{c.lower()}") for c in docs.columns if c.lower() in results}
    found = language.identify(docs.withColumnsRenamed(aside), language.learn(docs))
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("bits_per_byte") <= MAX_BITS_PER_BYTE))
    return kept.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of lines that an earlier document holds, and documents of which nothing is left.

    Null and empty texts stay as they are; `n_chars`, where there is one, follows the text.
    """
    removed = unused_name(docs, "lines_removed")
    found = lines.remove_repeated_lines(docs, removed=removed)
    return found.where((F.col(removed) == 0) | (F.trim("text") != "")).select(
        *(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; texts without words are one group."""
    return simhash.first_of_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.repeat_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, their number and the text they decode to."""
    tokens = bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    return tokens.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", known_languages),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a tables folder."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
