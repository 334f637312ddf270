"""Near-duplicate vectors by product quantisation, without missing a link.

Vectors lie in inverted lists, each around a coarse centre; what remains after subtracting the
centre is coded by subspace.  A vector probes every list that can hold a link of it: by
geometry, all lists whose border with its own list is no farther away than the link distance.
In a list, table lookups give approximate cosines from the codes; each code's known error tells
which vectors can reach the threshold, and only those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.components import connected_components, saved
from tablegate.sources.tables import table_path

COSINE = 0.93
SAMPLE = 20_000    # vectors the centres and codes are fitted on, about
LIST_SIZE = 2_000  # vectors of a list, on average
MAX_LISTS = 1_024
PARTS = 8          # subspaces
CODES = 64         # codes in a subspace
BLOCK = 1_024      # vectors of a list that are compared in one task, about
SLACK = 1e-6       # for rounding in approximate cosines


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced points of the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between every row of both, by a matrix product: memory grows with the rows, not with their length."""
    return np.maximum((a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1), 0.0)


@dataclass
class Quantiser:
    centres: np.ndarray
    codes: np.ndarray  # part, code, component

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        """Fit to unit vectors whose length is a multiple of PARTS."""
        centres = _centres(sample, lists)
        rest = sample - centres[(sample @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)]
        return cls(centres, np.stack([_centres(part, CODES) for part in np.split(rest, PARTS, 1)]))

    def place(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list of every vector, and whether it must probe each list."""
        away = _squared_distances(units, self.centres)
        own = away.argmin(1)
        between = np.sqrt(_squared_distances(self.centres[own], self.centres))
        border = (away - away[np.arange(len(own)), own, None]) / np.maximum(2 * between, 1e-12)
        return own, border <= np.sqrt(2 - 2 * COSINE) + SLACK

    def encode(self, units: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors, and the distance between each vector and what its codes stand for."""
        rest = np.split(units - self.centres[lists], PARTS, 1)
        codes = np.stack([(p @ c.T - (c ** 2).sum(1) / 2).argmax(1) for p, c in zip(rest, self.codes)], 1)
        error = sum(((p - c[k]) ** 2).sum(1) for p, c, k in zip(rest, self.codes, codes.T))
        return codes, np.sqrt(error)


def _units(vectors: pd.Series) -> np.ndarray:
    """The vectors scaled to length one, padded with zeros to a multiple of PARTS."""
    size = -(-max(map(len, vectors)) // PARTS) * PARTS
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _link_matrix(model: Quantiser, units: np.ndarray, stored: np.ndarray, place: int) -> np.ndarray:
    """Which vectors reach the threshold with which stored ones of list `place`."""
    codes, error = model.encode(stored, np.full(len(stored), place))
    near = np.repeat((units @ model.centres[place])[:, None], len(stored), 1)
    for part, table, code in zip(np.split(units, PARTS, 1), model.codes, codes.T):
        near += (part @ table.T)[:, code]
    found = near >= COSINE - error - SLACK
    left, right = np.nonzero(found)
    for start in range(0, len(left), 1 << 16):
        a, b = left[start:start + (1 << 16)], right[start:start + (1 << 16)]
        found[a, b] = (units[a] * stored[b]).sum(1) >= COSINE
    return found


def _dealt(placed: DataFrame) -> DataFrame:
    """Deal vectors with their list `own` and the lists they probe into groups (label, place, i, j).

    The probing and the stored vectors of a label and list are each cut into blocks of about
    BLOCK; probing block i meets stored block j in one group.
    """
    probes = placed.withColumn("place", F.explode("probes"))
    blocks = (probes.groupBy("label", "place")
              .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("asking"), F.ceil(F.count_if(F.col("own") == F.col("place")) / BLOCK).cast("int").alias("held"))
              .where("held > 0"))
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    stored = (placed.withColumn("place", F.col("own")).join(blocks, ["label", "place"])
              .select("label", "place", every("asking").alias("i"), block("held").alias("j"), "id", "copies", "vector", F.lit(True).alias("stored")))
    probing = (probes.join(blocks, ["label", "place"])
               .select("label", "place", block("asking").alias("i"), every("held").alias("j"), "id", "copies", "vector", F.lit(False).alias("stored")))
    return stored.union(probing)


def near_duplicates(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(id, n_links, component): vectors of equal label whose cosine is at least COSINE are linked.

    `n_links` counts the other vectors linked directly; `component` is the smallest id reachable
    by links.  A vector that is null, empty, all zeros, or holds null or non-finite components,
    and one without a label, links with nothing.  Equal vectors are compared once.  A shorter
    vector counts as padded with zeros.  Every row gives a row, repeated ones included.
    """
    spark, value = vectors.sparkSession, F.col(f"`{vector}`")
    rows = vectors.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"), value.cast("array<double>").alias("vector"))
    sound = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    distinct = saved(rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    picked = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= SAMPLE / count * 1_000_000)
    pad = lambda v: F.slice(F.concat(v, F.array_repeat(F.lit(0.0), width)), 1, width)
    distinct = distinct.withColumn("vector", pad(F.col("vector")))
    sample = picked.select("id", pad(F.col("vector")).alias("vector")).toPandas().sort_values("id")
    if sample.empty:
        sample = distinct.limit(1).toPandas()
    model = spark.sparkContext.broadcast(Quantiser.fit(_units(sample.vector), min(MAX_LISTS, -(-count // LIST_SIZE))))

    @F.pandas_udf("own int, probes array<int>")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, probes = [], []
            for start in range(0, len(batch), 256):
                lists, near = model.value.place(_units(batch[start:start + 256]))
                own += lists.tolist()
                probes += [np.flatnonzero(row) for row in near]
            yield pd.DataFrame({"own": own, "probes": probes})

    placed_rows = saved(distinct.withColumn("p", placed("vector")).select("label", "id", "copies", "vector", "p.*"))
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        held, asked = group[group.stored], group[~group.stored]
        if held.empty or asked.empty:
            return pd.DataFrame({"id": [], "root": [], "links": []})
        linked = _link_matrix(model.value, _units(asked.vector), _units(held.vector), int(group.place.iloc[0]))
        a, b = asked.id.to_numpy(), held.id.to_numpy()
        linked &= a[:, None] != b
        # Connect the block's vectors: the smallest id spreads along the links until nothing changes.
        none, left, right = np.iinfo(np.int64).max, a.copy(), b.copy()
        while True:
            new_left = np.minimum(left, np.where(linked, right, none).min(1))
            new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(0))
            if (new_left == left).all() and (new_right == right).all():
                break
            left, right = new_left, new_right
        links = linked @ held.copies.to_numpy()
        out = pd.DataFrame({"id": np.r_[a, b], "root": np.r_[left, right], "links": np.r_[links, np.zeros(len(b), np.int64)]})
        return out[(out.links > 0) | (out.id != out.root)]

    found = saved(_dealt(placed_rows).groupBy("label", "place", "i", "j").applyInPandas(compare, "id long, root long, links long"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy(F.col("id").alias("node_id")).agg(F.sum("links").alias("links"))
    classes = (placed_rows.select("label", "id", "copies", "vector")
               .join(totals, F.col("id") == F.col("node_id"), "left").join(roots, F.col("id") == F.col("node"), "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    return rows.withColumn("vector", pad(F.col("vector"))).join(classes, ["label", "vector"], "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one of its group to keep."""
    found = near_duplicates(spark.read.parquet(table_path(tables, "embeddings")))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
