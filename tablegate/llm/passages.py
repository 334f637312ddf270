"""Passages that documents share, found by collinear chaining of word seeds.

A seed is a run of eight words.  Every stretch of twenty starting places keeps the seed with the
smallest hash, so two documents that share a run of 27 words also share a seed.  Each seed is
joined to the first document that holds it.  Per pair of documents, matches that advance in both
texts are chained, a Fenwick tree finding the best predecessor under gap costs; then the words
of both texts along the chain are aligned, and the alignment goes on across differences at both
ends.  A single shared seed is enough to find a passage; one whose equal runs are all shorter than
27 words may have none.

The seeds of a passage can each have another first holder, none of which holds the passage.  So
seeds outside all passages found are looked up once more, now in runs of neighbouring seeds, each
joined to the first document that holds the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.components import saved
from tablegate.llm.vocabulary import parts
from tablegate.sources.tables import table_path

SEED = 8          # words
STRETCH = 20      # starting places of which at least one seed is kept
GAP_COST = 0.08   # points per word that two matches of a chain lie apart, on either side; a match earns SEED, enough for MAX_GAP
MAX_GAP = 40      # words between two matches beyond which a chain is cut
MIN_WORDS = 40    # words of a passage
MIN_SHARE = 0.8   # of the aligned words that must be equal
DIFFERENCES = 8   # in a row that the ends of a passage may cross: as many as the shortest passage can have
END_COSTS = 2, 4  # equal words that must make up for a difference at the ends; 4 keeps each end at MIN_SHARE
NEAR = 48         # words around a match that are searched for common words first
RUN = 5           # neighbouring seeds that are looked up together, at most
WORD_CACHE = 500_000
PLACES = ["start_word", "end_word", "source_start", "source_end", "equal_share"]

_hashes: dict[bytes, int] = {}


def _word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for every word; only the case of A-Z is ignored."""
    words = (text or "").encode().lower().split()
    if len(_hashes) > WORD_CACHE:
        _hashes.clear()
    found = list(map(_hashes.get, words))
    for i, known in enumerate(found):
        if known is None:
            found[i] = _hashes[words[i]] = xxhash.xxh64_intdigest(words[i])
    return np.array(found, np.uint64)


def _extreme(values: np.ndarray, width: int, best) -> np.ndarray:
    """The smallest or largest value of every window of `width`."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds kept of a text."""
    n = len(words) - SEED + 1
    if n < 1:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    mixed = np.zeros(n, np.uint64)
    for i in range(SEED):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    least = _extreme(mixed, min(STRETCH, n), np.minimum)
    edge = np.zeros(min(STRETCH, n) - 1, np.uint64)
    kept = _extreme(np.concatenate([edge, least, edge]), min(STRETCH, n), np.maximum) == mixed
    return np.flatnonzero(kept).astype(np.int32), mixed[kept].astype(np.int64)


def chains(matches: np.ndarray) -> list[np.ndarray]:
    """Split matches (place, other place) into chains that advance in both texts, best first.

    A match adds SEED points to the best chain before it, less the gap's cost; both depend on
    the sum of a match's places only, so that a Fenwick tree of prefix maxima suffices.
    """
    matches = matches[np.lexsort((-matches[:, 1], matches[:, 0]))]
    rank = (np.unique(matches[:, 1], return_inverse=True)[1] + 1).tolist()
    size, total = max(rank), (matches.sum(1) * GAP_COST).tolist()
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before = [], []
    for i, (r, cost) in enumerate(zip(rank, total)):
        best, at = (-np.inf, -1), r - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gained = best[0] - cost
        score.append(SEED + max(gained, 0.0))
        before.append(best[1] if gained > 0 else -1)
        offer, at = (score[-1] + cost, i), r
        while at <= size:
            tree[at] = max(tree[at], offer)
            at += at & -at
    out, used = [], [False] * len(rank)
    for end in sorted(range(len(rank)), key=lambda i: -score[i]):
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(end)
            end = before[end]
        if chain:
            chain = matches[chain[::-1]]
            out += np.split(chain, 1 + np.flatnonzero((np.diff(chain, axis=0) > MAX_GAP + SEED).any(1)))
    return out


def _run(a: np.ndarray, b: np.ndarray) -> int:
    """How many words at the beginning of both texts are equal."""
    at, width, n = 0, 16, min(len(a), len(b))
    if not n or a[0] != b[0]:
        return 0
    while at < n:
        end = min(at + width, n)
        same = a[at:end] == b[at:end]
        if not same.all():
            return at + int(same.argmin())
        at, width = end, 4 * width
    return n


def can_gain(a: np.ndarray, b: np.ndarray, cost: int) -> bool:
    """Whether aligning on from two different words can make up for the differences, judged by the next NEAR words.

    e equal words make up for d differences if e > cost * d, so one run has over `cost` equal words.  Without such
    a run nearby, only a path that leaves these words can gain.  It has e + d >= NEAR by then, and is only followed
    while e >= cost * (d - DIFFERENCES - 1), so that (1 + cost) * e >= cost * (NEAR - DIFFERENCES - 1).
    """
    near, other = a[:NEAR].tolist(), b[:NEAR].tolist()
    if (1 + cost) * sum(map(set(other).__contains__, near)) >= cost * (NEAR - DIFFERENCES - 1):
        return True
    runs = lambda words: zip(*(words[i:] for i in range(cost + 1)))
    return not set(runs(near)).isdisjoint(runs(other))


def extend(a: np.ndarray, b: np.ndarray, cost: int) -> tuple[int, int, int]:
    """Align the beginnings of two texts: words taken of each, and how many are equal.

    An equal word earns a point; a changed, added or missing one costs `cost`.  For each number
    of differences, the farthest place on every diagonal is kept, as long as its score is at most
    DIFFERENCES differences below the best.
    """
    n = _run(a, b)
    best, score, paid = (n, n, n), n, 0
    if not can_gain(a[n:], b[n:], cost):
        return best
    reached = {0: (n, n)}  # place in a and equal words, by how far b is ahead
    while reached:
        paid += cost
        tried: dict[int, tuple[int, int]] = {}
        for ahead, (at, equal) in reached.items():
            for to, start in ((ahead, at + 1), (ahead + 1, at), (ahead - 1, at + 1)):
                if start <= len(a) and 0 <= start + to <= len(b):
                    tried[to] = max(tried.get(to, (-1, 0)), (start, equal))
        reached = {}
        for ahead, (at, equal) in tried.items():
            n = _run(a[at:], b[at + ahead:])
            at, equal = at + n, equal + n
            if equal - paid > score:
                best, score = (at, at + ahead, equal), equal - paid
            if equal - paid >= score - cost * DIFFERENCES:
                reached[ahead] = at, equal
    return best


def promising(at: int, other: int, a: np.ndarray, b: np.ndarray) -> bool:
    """Whether a passage can lie around a lone seed at `at` and `other`, judged by common words nearby.

    A passage has MIN_SHARE * MIN_WORDS = 32 equal words, of which the seed holds SEED.  An end within
    NEAR = 48 words needs its equal words there.  An end that goes on further has more than 24 of them: a
    path of e equal words and d differences is followed only while e - 2 * d > -20 (END_COSTS and
    DIFFERENCES), and 48 words with e < 25 take d > 23.  The same bound keeps d under 34, so that
    the equal words lie within the next 2 * NEAR words of the other text.
    """
    after, before = set(b[other + SEED:other + SEED + 2 * NEAR].tolist()), set(b[max(other - 2 * NEAR, 0):other].tolist())
    common = sum(map(after.__contains__, a[at + SEED:at + SEED + NEAR].tolist())) + \
        sum(map(before.__contains__, a[max(at - NEAR, 0):at].tolist()))
    return common + SEED >= MIN_SHARE * MIN_WORDS


def align(chain: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, int, float]:
    """The passage around a chain: start and end in both texts, and the share of equal words."""
    (a0, b0), (a1, b1) = chain[0].tolist(), (chain[-1] + SEED).tolist()
    within, x, y = 0, a0, b0
    for i, j in [*chain.tolist(), (a1, b1)]:
        if i - x == j - y:  # as many words on both sides: compare them one by one
            within += int((a[x:i] == b[y:j]).sum())
        else:
            within += sum(m.size for m in SequenceMatcher(None, a[x:i].tolist(), b[y:j].tolist(), False).get_matching_blocks())
        x, y = i, j
    for cost in END_COSTS:
        back, other_back, before = extend(a[:a0][::-1], b[:b0][::-1], cost)
        on, other_on, after = extend(a[a1:], b[b1:], cost)
        start, end, other, stop = a0 - back, a1 + on, b0 - other_back, b1 + other_on
        share = (before + within + after) / max(end - start, stop - other, 1)
        if share >= MIN_SHARE:
            break
    return start, end, other, stop, share


def passages_between(matches: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Start and end in both texts and share of equal words of each passage around the matches."""
    covered, found = np.zeros(len(a), bool), []
    left = chains(matches)[::-1]
    while left:
        chain = left.pop()
        if covered[chain[0, 0]:chain[-1, 0] + SEED].all():
            continue  # within a passage that is already found
        if len(chain) == 1 and not promising(*chain[0].tolist(), a, b):
            continue
        start, end, other, stop, share = align(chain, a, b)
        if min(end - start, stop - other) >= MIN_WORDS and share >= MIN_SHARE:
            covered[start:end] = True
            found.append((start, end, other, stop, share))
        elif share < MIN_SHARE and len(chain) > 1:  # its parts may still be passages
            cut = 1 + int(np.diff(chain.sum(1)).argmax())
            left += [chain[cut:], chain[:cut]]
    return found


def _compared(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs (id, source_id, matches) with the passages found, and the places and hashes of loose seeds.

    Seeds deep within a passage are not loose: whatever shares them and words outside the passage
    also shares MIN_WORDS words of it.
    """
    sides = (pairs.join(words.select(F.col("id").alias("source_id"), F.col("words").alias("source_words")), "source_id")
             .join(words, "id"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                a, b = np.frombuffer(row.words, "<u2"), np.frombuffer(row.source_words, "<u2")
                matches = np.array([(m["at"], m["source_at"]) for m in row.matches], np.int64)
                found = passages_between(matches, a, b)
                at = np.unique(matches[:, 0])
                for start, end, *_ in found:
                    at = at[(at < start + MIN_WORDS) | (at + SEED > end - MIN_WORDS)]
                seed = [xxhash.xxh64_intdigest(a[i:i + SEED].tobytes()) for i in at.tolist()]
                rows.append((row.id, row.source_id, *([f[k] for f in found] for k in range(5)), at, np.array(seed, np.uint64).view(np.int64)))
            yield pd.DataFrame(rows, columns=["id", "source_id", *PLACES, "at", "seed"])

    kind = words.schema["id"].dataType.simpleString()
    return sides.mapInPandas(find, f"id {kind}, source_id {kind}, start_word array<int>, end_word array<int>, source_start array<int>, "
                                   "source_end array<int>, equal_share array<double>, at array<int>, seed array<long>")


def seed_runs(at: np.ndarray, seed: np.ndarray, passages: list[tuple[int, int]]) -> list[tuple[int, list[int], bool]]:
    """Runs of 2 to RUN neighbouring seeds: hash, places, and whether all lie outside the passages.

    Neighbours are at most MAX_GAP words apart, and a run ends once it spans MIN_WORDS words.
    """
    at, once = np.unique(at, return_index=True)
    seed, free = seed[once], np.ones(len(at), bool)
    for start, end in passages:
        free &= (at < start) | (at + SEED > end)
    places, names, free, runs = at.tolist(), seed.tolist(), free.tolist(), []
    for i in range(len(places)):
        for j in range(i + 1, min(i + RUN, len(places))):
            if places[j] - places[j - 1] > MAX_GAP + SEED:
                break
            runs.append((xxhash.xxh64_intdigest(repr(names[i:j + 1])) - 2**63, places[i:j + 1], all(free[i:j + 1])))
            if places[j] + SEED - places[i] >= MIN_WORDS:
                break
    return runs


def _pairs_by_runs(compared: DataFrame) -> DataFrame:
    """Pairs (id, source_id, matches) of documents and the first holders of their runs of free seeds."""
    kind = compared.schema["id"].dataType.simpleString()

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(row.id, *run) for row in batch.itertuples()
                                for run in seed_runs(row.at, row.seed, list(zip(row.start_word, row.end_word)))],
                               columns=["id", "run", "at", "free"])

    of_text = compared.groupBy("id").agg(F.collect_list(F.struct("at", "seed", "start_word", "end_word")).alias("x"))
    held = saved(of_text.select("id", *(F.flatten(f"x.{c}").alias(c) for c in ("at", "seed", "start_word", "end_word")))
                 .where(F.size("at") > 1).mapInPandas(runs, f"id {kind}, run long, at array<int>, free boolean"))
    first = saved(held.groupBy("run").agg(F.min(F.struct("id", "at")).alias("first"), F.max(F.when(F.col("free"), F.col("id"))).alias("last"))
                  .where("first.id < last"))
    matches = F.arrays_zip("at", F.col("first.at").alias("source_at"))
    return (held.where("free").join(first, "run").where("id > first.id")
            .select("id", F.col("first.id").alias("source_id"), F.explode(matches).alias("match"))
            .groupBy("id", "source_id").agg(F.collect_set("match").alias("matches")))


def shared_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, start_word, end_word, source_id, source_start, source_end, equal_share) of repeated passages.

    Every passage of at least MIN_WORDS words that also stands in a document with a smaller id,
    with at least MIN_SHARE of the words equal; places count words from 0, ends are exclusive.
    The source is the first document that holds one of the passage's seeds or, if that one does
    not hold the passage, a run of them.  Null, empty and short texts have no passages; rows
    without an id are left out, and rows with the same id are not compared with each other.
    """
    @F.pandas_udf("at array<int>, seed array<long>, words binary")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts(batches):
            rows = []
            for value in texts:
                words = _word_hashes(value)
                at, found = seeds(words)
                # two bytes a word are enough to align what the seeds have found
                rows.append((at, found, words.astype("<u2").tobytes()))
            yield pd.DataFrame(rows, columns=["at", "seed", "words"])

    sketches = saved(docs.select(F.col(f"`{id}`").alias("id"), sketched(F.col(f"`{text}`")).alias("s"))
                     .where("id IS NOT NULL").select("id", "s.*"))
    places = sketches.select("id", F.inline(F.arrays_zip("at", "seed")))
    # saved, so that the join deals out both sides afresh and can split a seed that many documents hold
    first = saved(places.groupBy("seed").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last"))
             .where("first.id < last").select("seed", F.col("first.id").alias("source_id"), F.col("first.at").alias("source_at")))
    pairs = (places.join(first, "seed").where("id > source_id").groupBy("id", "source_id")
             .agg(F.collect_list(F.struct("at", "source_at")).alias("matches")))
    words = sketches.select("id", "words")
    by_seeds = saved(_compared(pairs, words))
    by_runs = _compared(_pairs_by_runs(by_seeds), words)
    both = by_seeds.select("id", "source_id", *PLACES).union(by_runs.select("id", "source_id", *PLACES))
    return both.select("id", "source_id", F.inline(F.arrays_zip(*PLACES))).select("id", *PLACES[:2], "source_id", *PLACES[2:])


def document_shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of the documents that repeat an earlier document."""
    found = shared_passages(spark.read.parquet(table_path(tables, "documents")))
    return found.withColumnsRenamed({"id": "doc_id", "source_id": "source_doc_id"})
