"""Exact top-k search by inner product, through global score histograms.

Every query is scored against every vector, in blocks.  The first pass counts the scores of
each query in wide bins, which locates its k-th highest score within one bin; further passes
divide that bin until the score is known exactly.  The last pass keeps the vectors that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.llm.components import saved
from tablegate.sources.tables import table_path

BINS = 2048
BLOCK = 2048       # vectors in a block
QUERY_BLOCK = 256  # queries in a block
SCALE = 1024       # components are turned into whole numbers of this fraction


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows (id, vector) packed into blocks of at most so many: ids, and a matrix of doubles."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.iloc[start:start + rows]
                matrix = np.zeros((len(part), max(map(len, part.vector))))
                for row, vector in zip(matrix, part.vector):
                    row[:len(vector)] = vector
                yield pd.DataFrame({"ids": [part.id.to_numpy(np.int64).tobytes()], "matrix": [matrix.tobytes()],
                                    "width": [matrix.shape[1]]})

    return vectors.mapInPandas(pack, "ids binary, matrix binary, width int")


def _scores(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of queries and candidates, and their inner products; a query's own row is marked by the lowest number."""
    ids, own = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
    left = np.frombuffer(row.query_matrix).reshape(len(own), -1)
    right = np.frombuffer(row.matrix).reshape(len(ids), -1)
    width = min(left.shape[1], right.shape[1])
    scores = (left[:, :width] @ right[:, :width].T).astype(np.int64)
    scores[own[:, None] == ids] = np.iinfo(np.int64).min
    return own, ids, scores


def _histogram(k: int, width: int):
    """Count scores per query and bin of `width` from the query's `low` on, and those beyond the last bin."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own, _, scores = _scores(row)
                low = np.frombuffer(row.low, np.int64)[:, None]
                bins = np.where(scores < low, -1, np.minimum((np.maximum(scores, low) - low) // width, BINS))
                # the k-th highest score overall is no lower than that of this block, so lower bins don't matter
                floor = np.partition(bins, -k, 1)[:, -k] if bins.shape[1] > k else np.zeros(len(own), np.int64)
                query, at = np.nonzero((bins >= floor[:, None]) & (bins >= 0))
                cells, n = np.unique(query * (BINS + 1) + bins[query, at], return_counts=True)
                yield pd.DataFrame({"block": row.block, "query": cells // (BINS + 1), "bin": cells % (BINS + 1), "n": n})
    return count


def _narrow(k: int, width: int):
    """Move each query's `low` to the bin that holds its k-th highest score."""
    def narrow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lows = []
            for row in batch.itertuples():
                low = np.frombuffer(row.low, np.int64).copy()
                counts = np.zeros((len(low), BINS + 1), np.int64)
                for cell in (row.cells if row.cells is not None else ()):
                    counts[cell["query"], cell["bin"]] = cell["n"]
                reached = counts[:, ::-1].cumsum(1)[:, ::-1] >= k
                low += width * np.where(reached.any(1), BINS - reached[:, ::-1].argmax(1), 0)
                lows.append(low.tobytes())
            yield pd.DataFrame({"block": batch.block, "low": lows})
    return narrow


def _select(k: int):
    """The scores from each query's `low` on; of those equal to it, the k smallest ids of a block suffice."""
    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own, ids, scores = _scores(row)
                low, order = np.frombuffer(row.low, np.int64)[:, None], np.argsort(ids, kind="stable")
                scores, ids = scores[:, order], ids[order]
                ties = scores == low
                query, at = np.nonzero((scores > low) | ties & (ties.cumsum(1) <= k))
                yield pd.DataFrame({"query_id": own[query], "vec_id": ids[at], "score": scores[query, at]})
    return select


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of every query with other rows.

    Components x count as floor(1024 * x).  Ties go to the smaller id; with k other rows or
    fewer, all are returned.  Vectors that are null or hold null or non-finite components take
    no part; a shorter vector counts as padded with zeros.  Scores are exact up to 2**53.  A query
    is not compared with any row that has its id.
    """
    value = F.col(f"`{vector}`")
    whole = vectors.select(F.col(f"`{id}`").cast("long").alias("id"), is_query.alias("is_query"), F.transform(
        value, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector")).where(
        F.col("id").isNotNull() & value.isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    bound = whole.agg(F.max(square)).first()[0]
    result = "query_id long, vec_id long, score long"
    if bound is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    bound = int(bound) + 1  # by the Cauchy-Schwarz inequality, no score lies beyond it
    candidates = saved(_blocks(whole.select("id", "vector"), BLOCK))
    queries = saved(_blocks(whole.where("is_query").select("id", "vector"), QUERY_BLOCK).select(
        F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix")))

    @F.pandas_udf("binary")
    def lowest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda packed: np.full(len(packed) // 8, -bound, np.int64).tobytes())

    lows, width = queries.select("block", lowest("query_ids").alias("low")), 2 * bound + 1
    while width > 1:
        width = -(-width // BINS)
        pairs = queries.join(lows, "block").crossJoin(candidates)  # the stated queries, in blocks, against all blocks
        cells = (pairs.mapInPandas(_histogram(k, width), "block long, query int, bin int, n long")
                 .groupBy("block", "query", "bin").agg(F.sum("n").alias("n"))
                 .groupBy("block").agg(F.collect_list(F.struct("query", "bin", "n")).alias("cells")))
        lows = saved(lows.join(cells, "block", "left").mapInPandas(_narrow(k, width), "block long, low binary"))
    found = queries.join(lows, "block").crossJoin(candidates).mapInPandas(_select(k), result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors with the highest inner product for every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 100 == 0)
