"""BPE encoding by speculation: longest matches first, exact merging only where they fail.

Each word is first cut greedily into the longest tokens of the vocabulary.  A cut is the BPE
encoding exactly if merging the letters of every two adjacent tokens gives those tokens back,
so one check over the distinct adjacent pairs of a batch confirms most words; only the words
with a failing pair are merged by rank.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.vocabulary import (WHITE_SPACE, Vocabulary, character_ranges, newer_characters, parts, read_tokenizer,
                                      token_texts, tokenizer_file)
from tablegate.sources.tables import table_path

WORD_CACHE = 250_000     # encoded words a worker remembers
PAIR_CACHE = 2_000_000   # checked token pairs a worker remembers
SLICE_CHARS = 1_000_000  # characters of text that are split into words at a time


def word_pattern(last: int) -> re.Pattern:
    """How the vocabulary's tokenizer splits normalized text into words; white space is dropped.

    Right for texts without characters beyond code point `last`; a lower one is faster.
    """
    letters, numbers = character_ranges("L", last), character_ranges("N", last)
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{WHITE_SPACE}{letters}{numbers}]+")


class SpeculativeEncoder:
    """Encodes texts to token ids; remembers words and pairs between batches."""

    def __init__(self, content: bytes):
        self.vocabulary = v = Vocabulary(content)
        self._inner, self._final, self._reach = {}, {}, {}
        for text, i in v.ids.items():
            spelled, ends = v.spelled(i)
            for table in (self._final,) * ends + (self._inner,) * (not ends or not v.suffix):
                table[spelled] = i
            self._reach[spelled[:2]] = max(self._reach.get(spelled[:2], 1), len(spelled))
        self._special = re.compile("(" + "|".join(map(re.escape, v.special)) + ")") if v.special else None
        self._newer_lower = newer_characters()[1]
        self._newer = re.compile(f"[{''.join(map(chr, self._newer_lower)) or chr(0xFFFF)}]").search
        self._astral = re.compile("[\U00010000-\U0010ffff]").search
        self._find_words, self._find_any_words = word_pattern(0xFFFF).findall, word_pattern(0x10FFFF).findall
        self._fixed = {text: np.uint32(i).tobytes() for text, i in v.special.items()}
        self._words: dict[str, bytes] = {}
        self._pairs, self._stable = np.empty(0, np.int64), np.empty(0, bool)

    def split(self, text: str) -> list[str]:
        """The words of a text, and the special tokens that it spells out."""
        parts = self._special.split(text) if self._special else [text]
        out: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(part)
            elif part:
                # one letter at a time, a capital sigma never becomes a final sigma
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                if self._newer(lower):
                    lower = lower.translate(self._newer_lower)
                out += (self._find_any_words if self._astral(lower) else self._find_words)(lower)
        return out

    def propose(self, word: str) -> list[int]:
        """Cut a spelled word greedily into the longest tokens."""
        out, start, n = [], 0, len(word)
        while start < n:
            reach = self._reach.get(word[start:start + 2], 1)
            if n - start <= reach and (token := self._final.get(word[start:])) is not None:
                out.append(token)
                break
            for end in range(min(start + reach, n - 1), start, -1):
                if (token := self._inner.get(word[start:end])) is not None:
                    out.append(token)
                    start = end
                    break
            else:  # only the last letter is left
                out.append(self._final[word[start:]])
                break
        return out

    def _check(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair of adjacent tokens is stable; pairs not seen before are merged once."""
        distinct, where = np.unique(pairs, return_inverse=True)
        new = np.setdiff1d(distinct, self._pairs, assume_unique=True)
        if len(new):
            if len(self._pairs) > PAIR_CACHE:
                self._pairs, self._stable, new = distinct[:0], self._stable[:0], distinct
            bits, low = Vocabulary.PAIR_BITS, Vocabulary.TOKEN_MASK
            found = [self.vocabulary.stable(*((p >> bits, p & low) if p >> bits != low else (p & low,)))
                     for p in new.tolist()]
            keys, values = np.concatenate([self._pairs, new]), np.concatenate([self._stable, np.array(found, bool)])
            order = np.argsort(keys)
            self._pairs, self._stable = keys[order], values[order]
        return self._stable[np.searchsorted(self._pairs, distinct)][where]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not remembered yet."""
        v = self.vocabulary
        spelled = [v.spell(w) for w in words]
        proposed = [self.propose(s) for s in spelled]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        tokens = np.fromiter((t for p in proposed for t in p), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(words)), sizes)
        alone = v.TOKEN_MASK  # stands before a token that is a whole word
        first = np.r_[True, owner[1:] != owner[:-1]]
        before = np.where(first, alone, np.r_[0, tokens[:-1]])
        checked = ~first | (sizes[owner] == 1)
        failing = np.zeros(len(words), bool)
        failing[owner[checked][~self._check((before << v.PAIR_BITS | tokens)[checked])]] = True
        packed, ends = tokens.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        start = 0
        for word, letters, bad, end in zip(words, spelled, failing.tolist(), ends):
            self._words[word] = np.array(v.merge(v.symbols(letters)), "<u4").tobytes() if bad else packed[start:end]
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of every text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        start = 0
        while start < len(texts):
            split, size = [], 0
            while start < len(texts) and size < SLICE_CHARS:
                text = texts[start] or ""
                split.append(self.split(text))
                size += len(text) + 1
                start += 1
            if len(self._words) > WORD_CACHE:
                self._words.clear()
            self._words.update(self._fixed)
            if new := sorted({w for words in split for w in words if w not in self._words}):
                self.learn(new)
            out += [b"".join(map(self._words.__getitem__, words)) for words in split]
        return out


def join_tokens(ids: bytes, texts: list[str]) -> str:
    """The tokens' texts, separated by blanks: this vocabulary's tokenizer has no decoder."""
    return " ".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[int, SpeculativeEncoder] = {}


def _encoder(content: bytes) -> SpeculativeEncoder:
    """This worker's encoder for a tokenizer file; kept between tasks."""
    key = hash(content)
    if key not in _encoders:
        _encoders[key] = SpeculativeEncoder(content)
    return _encoders[key]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add column `ids`: the text's token ids, packed as little-endian unsigned 32-bit integers.

    A null text counts as an empty one and gives no tokens.  The strings of special tokens
    inside a text become those tokens.  Other columns and repeated rows pass unchanged; a
    column that already has the name `ids` is replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(content.value)
        for texts in parts(batches):
            yield pd.Series(encoder.encode(texts.tolist()), dtype=object)

    return docs.withColumn(ids, packed(F.col(f"`{text}`")))


def decode(tokens: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add column `text`: the tokens of the packed `ids` as text; null ids give an empty text."""
    content = tokens.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    @F.pandas_udf("string")
    def unpacked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = token_texts(content.value)
        for packed in parts(batches):
            yield pd.Series([join_tokens(p or b"", texts) for p in packed], dtype=object)

    return tokens.withColumn(text, unpacked(F.col(f"`{ids}`")))


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add both columns of `encode` and `decode` in one pass, with one Python worker for each task."""
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(content.value)
        for texts in parts(batches):
            packed = encoder.encode(texts.tolist())
            yield pd.DataFrame({"ids": packed, "decoded": [join_tokens(p, encoder.vocabulary.texts) for p in packed]})

    found = docs.withColumn("_tokens", both(F.col(f"`{text}`")))
    return found.withColumns({ids: F.col("_tokens.ids"), decoded: F.col("_tokens.decoded")}).drop("_tokens")


def encoded_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token count and digests of its token ids and of their decoded text."""
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    tokens = encode(docs, tokenizer).select("doc_id", "token_ids")
    return decode(tokens, tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
