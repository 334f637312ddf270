"""The tree of shared beginnings of conversations, from vertical bitmaps.

Conversations are cut into blocks of neighbouring ids.  In a block, every turn at every
position has a bitmap of the conversations that hold it there.  Going down from the root,
a node's bitmap and those of the next turns give its children; the bits count its members.

A beginning can be shared across blocks, so the blocks are walked twice.  The first walk
finds the smallest conversation of every node; the second one counts, each node being
counted as a child, leaf or first copy only in the block of its smallest conversation.
Then every count of a node is the sum of its counts in the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.components import saved

BLOCK = 4096   # conversations walked together, one bit each
ROWS = 1 << 18  # turns after which a block ends early
NEVER = 2**31 - 1


class Block(NamedTuple):
    """The nodes of one block, parents first and every subtree in one stretch."""
    row: np.ndarray      # where the node's last turn stands in its first conversation; -1 for the root
    first: np.ndarray    # number of its first conversation
    depth: np.ndarray
    members: np.ndarray
    parent: np.ndarray
    stop: np.ndarray     # the node after its subtree
    ends: list[tuple[int, int]]  # node, and the bitmap of the conversations that end there


def walk(starts: np.ndarray, turns: list) -> Block:
    """The tree of conversations whose turns are `turns[starts[i]:starts[i + 1]]`."""
    bounds = starts.tolist()
    postings: dict = {}
    ended: dict[int, int] = {}
    for c, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        bit = 1 << c
        ended[stop - start] = ended.get(stop - start, 0) | bit
        for place in range(start, stop):
            key = place - start, turns[place]
            postings[key] = postings.get(key, 0) | bit
    row, first, members, parent, stop, ends = [], [], [], [], [], []
    stack: list = [((1 << len(bounds) - 1) - 1, 0, -1)]
    while stack:
        todo = stack.pop()
        if isinstance(todo, int):  # the subtree of this node is complete
            stop[todo] = len(row)
            continue
        bitmap, depth, above = todo
        node, c = len(row), (bitmap & -bitmap).bit_length() - 1
        row.append(bounds[c] + depth - 1 if depth else -1)
        first.append(c)
        members.append(bitmap.bit_count())
        parent.append(max(above, 0))
        stop.append(0)
        stack.append(node)
        if done := bitmap & ended.get(depth, 0):
            ends.append((node, done))
        rest = bitmap ^ done
        while rest:
            c = (rest & -rest).bit_length() - 1
            child = rest & postings[depth, turns[bounds[c] + depth]]
            rest ^= child
            if child & (child - 1):
                stack.append((child, depth + 1, node))
                continue
            # a conversation on its own: the rest of it is a chain
            here, length = len(row), bounds[c + 1] - bounds[c] - depth
            row.extend(range(bounds[c] + depth, bounds[c + 1]))
            first.extend(repeat(c, length))
            members.extend(repeat(1, length))
            parent.append(node)
            parent.extend(range(here, here + length - 1))
            stop.extend(repeat(here + length, length))
            ends.append((here + length - 1, child))
    row, first = np.array(row), np.array(first)
    depth = np.where(row < 0, 0, row - starts[first] + 1)
    return Block(row, first, depth, np.array(members), np.array(parent), np.array(stop), ends)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of bounded numbers of whole conversations; each one starts with its header, whose size is negative."""
    held: list[pd.DataFrame] = []
    conversations = rows = 0
    for batch in batches:
        start = 0
        for header in np.flatnonzero(batch["size"].to_numpy() < 0).tolist():
            if conversations == BLOCK or rows + header - start >= ROWS:
                yield pd.concat([*held, batch.iloc[start:header]])
                held, conversations, rows, start = [], 0, 0, header
            conversations += 1
        held.append(batch.iloc[start:])
        rows += len(batch) - start
    if conversations:
        yield pd.concat(held)


def _path_keys(starts: np.ndarray, turns: pd.DataFrame) -> np.ndarray:
    """Two 64-bit keys for every turn, made of all turns from the first one on."""
    place = np.arange(len(turns)) - np.repeat(starts[:-1], np.diff(starts))
    out = np.zeros((len(turns) + 1, 2), np.uint64)
    for i, column in enumerate(("h1", "h2")):
        x = turns[column].to_numpy().astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # SplitMix64's finalizer
            x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
        total = np.r_[np.uint64(0), np.cumsum(x ^ x >> np.uint64(31), dtype=np.uint64)]
        out[:-1, i] = total[1:] - np.repeat(total[starts[:-1]], np.diff(starts))
    return out.view(np.int64)  # the last one, all zero, is the root's


def _walked(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, pd.DataFrame, Block, np.ndarray]]:
    """(headers, turns, tree, path keys) of every block."""
    for rows in _blocks(batches):
        header = rows["size"].to_numpy() < 0
        headers, turns = rows[header], rows[~header]
        starts = np.r_[np.flatnonzero(header) - np.arange(len(headers)), len(turns)]
        yield headers, turns, walk(starts, list(zip(turns["h1"].tolist(), turns["h2"].tolist()))), _path_keys(starts, turns)


def _first_walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for headers, _, tree, keys in _walked(batches):
        own, above = keys[tree.row], keys[tree.row[tree.parent]]
        yield pd.DataFrame({"k1": own[:, 0], "k2": own[:, 1], "p1": above[:, 0], "p2": above[:, 1], "depth": tree.depth,
                            "owner": headers["conv"].to_numpy()[tree.first], "inner": tree.stop > np.arange(len(tree.row)) + 1})


def _second_walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for headers, turns, tree, keys in _walked(batches):
        ids, n = headers["conv"].to_numpy(), len(tree.row)
        first, own_from, leaf, above = (headers[c].to_numpy()[tree.first] for c in ("conv", "own_from", "leaf", "above"))
        owned = own_from <= tree.depth
        sizes = np.r_[turns["size"].to_numpy(), 0][tree.row]

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.r_[0, np.cumsum(values)]
            return sums[tree.stop] - sums[:n]

        ends, first_end = np.full(n, None, object), np.zeros(n, np.int64)
        for node, bitmap in tree.ends:
            bits = np.frombuffer(bitmap.to_bytes(len(ids) // 8 + 1, "little"), np.uint8)
            done = ids[np.flatnonzero(np.unpackbits(bits, bitorder="little"))].tolist()
            ends[node], first_end[node] = ",".join(map(str, done)), done[0]
        parent = np.where(own_from < tree.depth, first, above)
        yield pd.DataFrame({
            "k1": keys[tree.row, 0], "k2": keys[tree.row, 1], "conv": first, "depth": tree.depth,
            "parent": parent, "parent_known": owned & (tree.depth > 0), "members": tree.members,
            "children": np.bincount(tree.parent[1:], owned[1:], n).astype(np.int64),
            "leaves": total(owned & leaf & (tree.stop == np.arange(n) + 1)),
            "saved": total(sizes * (tree.members - owned)), "ends": ends, "first_end": first_end})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the joined lists of every key, from rows sorted by key; never holds a whole list."""
    key, digest = None, None
    for batch in batches:
        out = []
        for k1, k2, ends in zip(batch["k1"].tolist(), batch["k2"].tolist(), batch["ends"]):
            if (k1, k2) == key:
                digest.update(b"," + ends.encode())
                continue
            if key:
                out.append((*key, digest.hexdigest()))
            key, digest = (k1, k2), hashlib.sha256(ends.encode())
        yield pd.DataFrame(out, columns=["k1", "k2", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["k1", "k2", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of a conversation, the empty one included.

    A node is named by its smallest conversation and its depth, the number of turns.  Columns:
    conv_id, depth, parent_conv_id (null for the root), n_convs (conversations that begin so),
    n_children, n_leaves (childless nodes in its subtree, itself included), saved_tokens (bytes
    of last turns in its subtree that repeat those of a smaller conversation), ends_sha256 (of
    the ids that end here, ascending and joined by commas; a list can be as long as the table).

    Turns are equal if role and text are; null counts as empty.  They are ordered by `turn`, null
    first; turns that share a number, and repeated rows, follow each other in an order fixed by
    their content.  Turns without a conversation are left out.  Ids are whole numbers.  A
    conversation without turns counts if `conversations` lists its id, and ends at the root.  An
    empty table has no nodes.
    """
    content = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text)]
    id = F.col(f"`{conversation}`").cast("long").alias("conv")
    lines = saved(turns.where(id.isNotNull()).select(
        id, F.col(f"`{turn}`").alias("turn"), F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit("second"), *content).alias("h2"),
        F.octet_length(content[1]).cast("long").alias("size")))
    ids = lines.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select(id).where("conv IS NOT NULL"))
    ids = saved(ids.distinct())
    unknown = {"own_from": F.lit(NEVER), "leaf": F.lit(False), "above": F.lit(0).cast("long")}

    def rows(headers: DataFrame) -> DataFrame:
        """Turns in order, each conversation's after its header, neighbouring conversations together."""
        header = headers.select("conv", F.lit(None).alias("turn"), F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"),
                                F.lit(-1).cast("long").alias("size"), *unknown)
        return (header.unionByName(lines.withColumns(unknown)).repartitionByRange("conv")
                .sortWithinPartitions("conv", F.col("size") >= 0, F.col("turn").asc_nulls_first(), "h1", "h2").drop("turn"))

    found = rows(ids.withColumns(unknown)).mapInPandas(
        _first_walk, "k1 long, k2 long, p1 long, p2 long, depth long, owner long, inner boolean")
    nodes = saved(found.groupBy("k1", "k2").agg(*(F.min(c).alias(c) for c in ("p1", "p2", "depth", "owner")), F.max("inner").alias("inner")))
    # from some depth on, a conversation is the smallest one of all its nodes
    chains = nodes.groupBy(F.col("owner").alias("conv")).agg(F.min(F.struct("depth", "p1", "p2")).alias("head"),
                                                             F.max(F.struct("depth", "inner")).alias("tail"))
    chains = chains.select("conv", F.col("head.depth").cast("int").alias("own_from"), (~F.col("tail.inner")).alias("leaf"), "head.p1", "head.p2")
    above = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("owner").alias("above"))
    known = ids.join(chains.join(above, ["p1", "p2"]), "conv", "left")

    parts = saved(rows(known.select("conv", *(F.coalesce(c, value).alias(c) for c, value in unknown.items()))).mapInPandas(
        _second_walk, "k1 long, k2 long, conv long, depth long, parent long, parent_known boolean, members long, children long, "
                      "leaves long, saved long, ends string, first_end long"))
    digests = (parts.where("ends IS NOT NULL").select("k1", "k2", "first_end", "ends").repartition("k1", "k2")
               .sortWithinPartitions("k1", "k2", "first_end").mapInPandas(_digests, "k1 long, k2 long, ends_sha256 string"))
    summed = parts.groupBy("k1", "k2").agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.max(F.when(F.col("parent_known"), F.col("parent"))).alias("parent_conv_id"),
        F.sum("members").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return summed.join(digests, ["k1", "k2"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("k1", "k2")
