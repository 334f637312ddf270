"""How the tokens of two tokenizers correspond, from inverted bitmaps of documents.

Both tokenizers cut a text's bytes; where both cut at the same place, a group of tokens ends.
Tokens of one group are linked.  Texts are numbered in blocks.  A block keeps, for every pair
of linked tokens, the bitmap of its texts that hold the pair; further bitmaps hold the binary
digits of how often, one plane for each digit.  Counting bits gives the number of texts and
links of a pair, and the planes bring the pair's count back to the texts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.vocabulary import byte_letters, read_tokenizer, tokenizer_file
from tablegate.session import new_work_dir
from tablegate.sources.tables import table_path

BLOCK = 2048          # texts numbered together: 11 bits of an entry, which leaves 5 for the plane
POSTINGS = 4_000_000  # pairs of texts and token pairs after which a block ends early
LINKS = 4_000_000     # links listed at a time
SLICE = 1_000_000     # characters of text encoded at a time

# How the byte-level tokenizer splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_tokens(content: bytes) -> dict[bytes, int]:
    """The ids of a byte-level BPE vocabulary by token, special tokens left out."""
    spec = json.loads(content)
    ids, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
    joined = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if joined != sorted(joined):
        raise ValueError("the vocabulary does not number its tokens in the order of its merges")
    byte_of = {letter: i for i, letter in enumerate(byte_letters())}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in ids.items() if token not in special}


class Aligner:
    """Encodes texts with a byte-level BPE vocabulary (A) and a SentencePiece model (B), and links the tokens."""

    def __init__(self, vocabulary: bytes, model: bytes):
        tokens = byte_tokens(vocabulary)
        self._a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self._b = b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                       for i in range(b.get_piece_size())]
        self._size_a = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            self._size_a[i] = len(token)
        self._size_b = np.array(list(map(len, self.pieces)))
        # every id in decimal digits, with each of the marks that can follow it
        most = max(len(self._size_a), len(self.pieces))
        self._written = np.array([f"{i}{mark}".encode() for i in range(most) for mark in (",", "|", ";", "")])
        self._length = np.char.str_len(self._written)

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of every text; none where one tokenizer's tokens don't spell a space and the text."""
        texts = [t or "" for t in texts]
        b = self._b.encode(texts, num_threads=1)
        b = [ids if t and b"".join(map(self.pieces.__getitem__, ids)) == b" " + t.encode() else [] for t, ids in zip(texts, b)]
        return [self._a.encode_ordinary(" " + t) if ids else [] for t, ids in zip(texts, b)], b

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], list[bytes], Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Counts of every text, its groups in writing, and its links as (text and pair, number)."""
        ids_a, ids_b = self.encode(texts)
        n = len(texts)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, n) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, total.sum()) for ids, total in ((ids_a, n_a), (ids_b, n_b)))
        end_a, end_b = np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b])
        last_a = np.isin(end_a, end_b, assume_unique=True)  # the tokens at which a group ends
        last_b = np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        groups = int(last_a.sum())
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        text_a = np.repeat(np.arange(n), n_a)
        bounds = np.searchsorted(text_a[last_a], np.arange(n + 1))  # of the groups of each text
        links = np.r_[0, np.cumsum(in_a * in_b)][bounds]
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(bounds), "n_links": np.diff(links)}

        before_b, through_a = np.cumsum(in_b) - in_b, np.cumsum(in_a)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + before_b[group_a]] = 4 * a + last_a
        mark = 2 * last_b
        mark[np.cumsum(n_b)[n_b > 0] - 1] = 3
        codes[np.arange(len(b)) + through_a[group_b]] = 4 * b + mark
        written = self._written[codes].tobytes().translate(None, b"\0")
        stops = np.r_[0, np.cumsum(self._length[codes])][np.r_[0, np.cumsum(n_a + n_b)]].tolist()
        return counts, [written[i:j] for i, j in zip(stops, stops[1:])], self._links(a, b, text_a, in_b[group_a], before_b[group_a])

    def _links(self, a: np.ndarray, b: np.ndarray, text: np.ndarray, partners: np.ndarray,
               first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Different (pair, text) keys and their number of links, for a bounded number of links at a time."""
        total, start = np.cumsum(partners), 0
        while start < len(a):
            stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + LINKS, "right")))
            n = partners[start:stop]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            other = b[np.repeat(first[start:stop], n) + within]
            yield np.unique((np.repeat(a[start:stop] * len(self.pieces), n) + other) * BLOCK + np.repeat(text[start:stop], n),
                            return_counts=True)
            start = stop


def _postings(keys: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """(pair, texts, links, planes) from (pair, text) keys: a plane's bitmap is stored as the places of its bits."""
    order = np.argsort(keys, kind="stable")
    keys, links = keys[order], links[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    keys, links = keys[starts], np.add.reduceat(links, starts)  # links of one text may come in several lots
    pair, text = np.divmod(keys, BLOCK)
    digits = [np.flatnonzero(links >> plane & 1) for plane in range(int(links.max()).bit_length())]
    bits = np.sort(np.concatenate([pair[at] << 16 | plane * BLOCK + text[at] for plane, at in enumerate(digits)]))
    starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    ends = np.r_[np.searchsorted(bits, pair[starts] << 16), len(bits)].astype(np.int32) * 2
    planes = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer((bits & 0xFFFF).astype("<u2"))])
    return pair[starts], np.diff(np.r_[starts, len(pair)]), np.add.reduceat(links, starts), planes


_aligners: dict[int, Aligner] = {}


def _aligner(vocabulary: bytes, model: bytes) -> Aligner:
    """This worker's aligner for two tokenizer files; kept between tasks."""
    key = hash((vocabulary, model))
    if key not in _aligners:
        _aligners[key] = Aligner(vocabulary, model)
    return _aligners[key]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """(ids, texts) of at most BLOCK rows and about SLICE characters."""
    for batch in batches:
        ids, texts = batch.columns
        total = np.cumsum(pc.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ids):
            stop = int(np.searchsorted(total, (total[start - 1] if start else 0) + SLICE, "right"))
            stop = min(max(stop, start + 1), start + BLOCK, len(ids))
            yield ids.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def _blocks(aligner: Aligner, batches: Iterator[pa.RecordBatch], digest: bool) -> Iterator[dict]:
    """Columns of the texts as they come, then those of their block's postings."""
    task = TaskContext.get()
    block = (task.partitionId() if task else 0) << 32
    held, texts, postings = [], 0, 0

    def finished() -> dict:
        pair, count, links, planes = _postings(*(np.concatenate(x) for x in zip(*held)))
        return {"block": np.full(len(pair), block), "pair": pair, "texts": count, "links": links, "planes": planes}

    for ids, part in _slices(batches):
        if texts + len(part) > BLOCK or postings > POSTINGS:
            if held:
                yield finished()
            block, held, texts, postings = block + 1, [], 0, 0
        counts, groups, links = aligner.align(part)
        yield {"block": np.full(len(part), block), "text": texts + np.arange(len(part)), "id": ids, **counts,
               "groups": [hashlib.sha256(g).hexdigest() if digest and g else g.decode() for g in groups]}
        for keys, number in links:
            held.append((keys + texts, number))
            postings += len(keys)
        texts += len(part)
    if held:
        yield finished()


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the links of every text, from the planes and counts of the pairs of whole blocks."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        blocks, planes, count, best = batch.columns
        blocks = blocks.to_numpy()
        size = pc.binary_length(planes).to_numpy() // 2
        bits = np.frombuffer(b"".join(planes.to_pylist()), "<u2").astype(np.int64)
        links = np.int64(1) << bits // BLOCK
        counted = links * np.repeat(count.to_numpy(), size)
        leading = links * np.repeat(best.to_numpy(zero_copy_only=False), size)
        owner = np.repeat(blocks, size)
        for block in np.unique(blocks).tolist():
            of_texts, mine = sums.setdefault(block, np.zeros((2, BLOCK), np.int64)), owner == block
            np.add.at(of_texts[0], bits[mine] % BLOCK, leading[mine])
            np.add.at(of_texts[1], bits[mine] % BLOCK, counted[mine])
    for block, of_texts in sums.items():
        yield pa.RecordBatch.from_pydict({"block": np.full(BLOCK, block), "text": np.arange(BLOCK), "n_best": of_texts[0], "count_sum": of_texts[1]})


def align_tokens(docs: DataFrame, vocabulary: str, model: str, id: str = "doc_id", text: str = "text",
                 digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Link the tokens of a byte-level BPE vocabulary file (A) and a SentencePiece model (B).

    The first result has one row for every row of `docs`: the id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links whose pair is in as many texts as any pair of its A token), count_sum
    (texts of the pair, summed over all links) and groups, as in `a1,a2|b1;a3|b2,b3` - or their
    SHA-256 if `digest`, since they are longer than the text.  The second one has one row for every
    linked pair: a, b, texts and links.

    A encodes a space and the text, as B does by itself; strings of special tokens are plain text.
    Null and empty texts, and texts that B does not spell byte by byte, have no tokens: zeros and
    an empty string.  Repeated rows are texts of their own.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((read_tokenizer(vocabulary), read_tokenizer(model)))
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    of_id = docs.select(F.col(f"`{id}`")).schema[0].dataType.simpleString()
    types = {c: "long" for c in ("block", "text", *counts, "pair", "texts", "links")} | {"id": of_id, "groups": "string", "planes": "binary"}

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = {c: pa.int64() for c in types} | {"groups": pa.string(), "planes": pa.binary()}
        for columns in _blocks(_aligner(*files.value), batches, digest):
            if "id" in columns:
                arrow["id"] = columns["id"].type
            empty = len(columns["block"])
            yield pa.RecordBatch.from_pydict({c: pa.array(columns[c], t) if c in columns else pa.nulls(empty, t) for c, t in arrow.items()})

    path = new_work_dir(spark, "token-alignment")  # texts and postings come out of one pass over the documents
    docs.select(F.col(f"`{id}`"), F.col(f"`{text}`").cast("string")).mapInArrow(
        indexed, ", ".join(f"{c} {t}" for c, t in types.items())).write.parquet(path)
    rows = spark.read.parquet(path)
    postings = rows.where("pair IS NOT NULL").select("block", "pair", "texts", "links", "planes")

    # blocks have no text in common, so the bits of a pair's united bitmap are those of its blocks
    path = new_work_dir(spark, "token-pairs")
    postings.groupBy("pair").agg(F.sum("texts").alias("texts"), F.sum("links").alias("links")).write.parquet(path)
    width = len(_aligner(*files.value).pieces)
    pairs = spark.read.parquet(path).select("*", F.expr(f"pair div {width}").alias("a"), F.expr(f"pair % {width}").alias("b"))
    most = pairs.groupBy("a").agg(F.max("texts").alias("most"))  # no more rows than A has tokens
    scores = pairs.join(F.broadcast(most), "a").select("pair", F.col("texts").alias("count"), (F.col("texts") == F.col("most")).alias("best"))
    scored = postings.join(scores, "pair").select("block", "planes", "count", "best").repartition("block")
    sums = scored.mapInArrow(_returned, "block long, text long, n_best long, count_sum long")
    aligned = rows.where("text IS NOT NULL").select("block", "text", "id", *counts, "groups").join(sums, ["block", "text"], "left")
    return (aligned.select(F.col("id").alias(id), *counts, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups"),
            pairs.select("a", "b", "texts", "links"))


def document_token_alignment(spark: SparkSession, tables: str, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document correspond."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    aligned, _ = align_tokens(docs, vocabulary or tokenizer_file("byte_bpe_50k.json"), model or tokenizer_file("piece_bpe_32k.model"),
                              digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
