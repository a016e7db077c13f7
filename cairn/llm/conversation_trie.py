"""Which beginnings conversations share, and how many tokens a cache of prefixes would save.

Every distinct sequence of first turns is a node of a trie. Tasks insert their conversations
into a Z-fast trie in batches, and send each node once with the number of conversations behind
it, however many share it. Spark adds up what tasks found for the same node.

A step of a conversation is hashed together with its position, and a prefix is the exclusive or
of its steps' hashes (128 bits). So a very long conversation can be cut into stretches, which different tasks handle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.tables import kept
from cairn.llm.zfast_trie import Path, ZFastTrie, prefix_hashes

#: Turns in one stretch of a conversation.
STRETCH = 4096
#: Turns that a task's trie holds before it is sent and begun afresh.
MOST_TURNS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
_KEY = ["g", "h"]
_SUMS = ["n_leaves", "saved_tokens"]


def _numbered(spark: SparkSession, steps: DataFrame) -> DataFrame:
    """Add ``depth``, the place in the conversation from 1 on. Conversations are cut at the borders
    of sorted ranges, so that a long one is numbered by many tasks."""
    order = [F.asc_nulls_first("turn"), "a", "b"]
    placed = kept(spark, steps.repartitionByRange("conv_id", *order).withColumn("_range", F.spark_partition_id()), "turns")
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy("conv_id", "_range").agg(F.count(F.lit(1)).alias("n")).withColumn("_before", before).drop("n")
    number = F.row_number().over(Window.partitionBy("conv_id", "_range").orderBy(*order))
    return placed.withColumn("_number", number).join(offsets, ["conv_id", "_range"]).withColumn(
        "depth", F.col("_number") + F.coalesce("_before", F.lit(0))).drop("_range", "_number", "_before", "turn")


def _stretch_of(depth: str) -> Column:
    step = F.greatest(F.col(depth) - 1, F.lit(0))
    return (step - step % STRETCH).alias("stretch")


def _stretches(spark: SparkSession, steps: DataFrame, conversations: DataFrame) -> DataFrame:
    """Up to STRETCH steps per row, with ``stretch``, the number of steps before them, and the hash
    of those. Each conversation has a first stretch, be it empty."""
    hashed = steps.select("conv_id", "depth", F.xxhash64("depth", "a", "b").alias("g"), F.xxhash64("b", "a", "depth").alias("h"), "tokens")
    empty = conversations.select("conv_id", F.lit(0).alias("depth"), F.lit(0).alias("g"), F.lit(0).alias("h"), F.lit(0).alias("tokens"))
    grouped = hashed.union(empty).groupBy("conv_id", _stretch_of("depth")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "g", "h", "tokens"))).alias("steps"),
        *[F.bit_xor(k).alias(k) for k in _KEY])
    kept_steps = kept(spark, grouped.withColumn("steps", F.filter("steps", lambda s: s["depth"] > 0)), "stretches")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept_steps.where("stretch > 0").select("conv_id").distinct().join(kept_steps, "conv_id").select(
        "conv_id", "stretch", *[F.bit_xor(k).over(earlier).alias(f"start_{k}") for k in _KEY])
    return kept(spark, kept_steps.drop(*_KEY).join(starts, ["conv_id", "stretch"], "left").select(
        "conv_id", "stretch", *[F.coalesce(f"start_{k}", F.lit(0)).alias(f"start_{k}") for k in _KEY],
        *[F.col(f"steps.{c}").alias(c) for c in (*_KEY, "tokens")]), "stretches")


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Conversation, first depth, both halves of the prefix hashes, and tokens of each stretch."""
    ends = batch["g"].offsets.to_numpy()
    g, h, tokens = (batch[c].flatten().to_numpy() for c in ("g", "h", "tokens"))
    ends = ends - ends[0]
    for i, (a, b) in enumerate(pairwise(ends)):
        yield (batch["conv_id"][i].as_py(), batch["stretch"][i].as_py(),
               prefix_hashes(batch["start_g"][i].as_py(), g[a:b]), prefix_hashes(batch["start_h"][i].as_py(), h[a:b]), tokens[a:b])


def _found_nodes(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of the stretches in a task, each with its number of conversations and the smallest id."""
    trie, held, turns = ZFastTrie(), [], 0

    def sent() -> Iterator[pa.RecordBatch]:
        parts = []
        for node, depth in trie.edges():
            start, (g, h, tokens) = node.path.start, held[node.path.row]
            a, b = depth - start, node.length - start + 1
            if a == 0 and start:
                continue  # the stretch before counts this one
            before = slice(a - 1, b - 1)
            if a == 0:  # the root has no parent and no text
                parts.append((g[:1], h[:1], g[:1], h[:1], [0], [0], [node.first], [node.members]))
                continue
            parts.append((g[a:b], h[a:b], g[before], h[before], np.arange(depth, node.length + 1), tokens[before],
                          np.full(b - a, node.first), np.full(b - a, node.members)))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)],
                                             [*_KEY, "parent_g", "parent_h", "depth", "tokens", "conv_id", "n_convs"])

    for batch in batches:
        shared: dict[tuple[int, int], list[int]] = {}
        paths = []
        for conversation, start, g, h, tokens in _rows(batch):
            whole = (start, int(g[-1]), int(h[-1]))
            if whole in shared:
                shared[whole][1] += 1
                shared[whole][2] = min(shared[whole][2], conversation)
                continue
            shared[whole] = [len(paths), 1, conversation]
            keys = [x << 64 | y for x, y in zip(g.view(np.uint64).tolist(), h.view(np.uint64).tolist())]
            paths.append(Path(start, keys, len(held)))
            held.append((g, h, tokens))
            turns += len(g)
        for path, members, first in shared.values():
            trie.insert(paths[path], members, first)
        if turns > most_turns:
            yield from sent()
            trie, held, turns = ZFastTrie(), [], 0
    yield from sent()


def _below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes first reached by a conversation add to every node on its way."""
    for batch in batches:
        parts = []
        own, later = batch["own"].to_pylist(), np.array([batch[f"later_{c}"].to_numpy() for c in _SUMS])
        for i, (_, start, g, h, _) in enumerate(_rows(batch)):
            values = np.zeros((2, len(g)), np.int64)
            for node in own[i] or []:
                values[:, node["depth"] - start] = node["n_leaves"], node["saved_tokens"]
            sums = values[:, ::-1].cumsum(1)[:, ::-1] + later[:, i, None]
            skip = int(start > 0)
            parts.append((g[skip:], h[skip:], *sums[:, skip:]))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], [*_KEY, *_SUMS])


def _subtree_sums(stretches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved tokens below each node, itself included.

    Each node belongs to the conversation with the smallest id through it. Such a conversation
    carries the values of its nodes up its own way, so no node has to visit its descendants.
    """
    values = [(F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens")]
    own = nodes.select("conv_id", _stretch_of("depth"), "depth", *values).groupBy("conv_id", "stretch").agg(
        F.collect_list(F.struct("depth", *_SUMS)).alias("own"), *[F.sum(c).alias(c) for c in _SUMS])
    owners = own.select("conv_id").distinct()
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    later = stretches.select("conv_id", "stretch").join(owners, "conv_id").join(own.drop("own"), ["conv_id", "stretch"], "left").select(
        "conv_id", "stretch", *[F.coalesce(F.sum(c).over(deeper), F.lit(0)).alias(f"later_{c}") for c in _SUMS])
    rows = stretches.join(later, ["conv_id", "stretch"]).join(own.drop(*_SUMS), ["conv_id", "stretch"], "left")
    found = rows.mapInArrow(_below, "g bigint, h bigint, n_leaves bigint, saved_tokens bigint")
    return found.groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in _SUMS])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids that end at each node, from rows sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        done = []
        keys = np.stack([batch[k].to_numpy() for k in _KEY], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)] if len(keys) else []
        for a, b in pairwise(cuts):
            text = ",".join(map(str, batch["conv_id"].slice(a, b - a).to_pylist())).encode()
            if node == tuple(keys[a]):
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = tuple(keys[a]), hashlib.sha256(text)
        yield from _digests(done)
    if node is not None:
        yield from _digests([(*node, digest.hexdigest())])


def _digests(done: list[tuple[int, int, str]]) -> Iterator[pa.RecordBatch]:
    if done:
        g, h, text = zip(*done)
        yield pa.RecordBatch.from_arrays([pa.array(g, pa.int64()), pa.array(h, pa.int64()), pa.array(text)], [*_KEY, "ends_sha256"])


def prefix_nodes(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` holds conv_id, turn, role and text; turns are taken in the order of ``turn``, null
    first, and on equal ones in a fixed order of their contents. ``conversations`` (conv_id) may
    name further conversations, which have no turns. Null roles and texts count as empty; turns without a conv_id are left out;
    repeated turns count as often as they occur; other columns are ignored; no conversations give no rows.

    Returned are ``conv_id``, the smallest id that begins so; ``depth``, the number of turns;
    ``parent_conv_id``; ``n_convs``, the conversations that begin so; ``n_children``; over the
    subtree ``n_leaves`` and ``saved_tokens``, the words that needn't be read again if every
    prefix is read once; and ``ends_sha256``, the digest of the ids that end here.

    The ids that end at one node are sorted and digested as a stream, by one task for each node.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    steps = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).alias("tokens"))
    numbered = _numbered(spark, steps)
    ids = numbered.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")))
    stretches = _stretches(spark, numbered, ids.distinct())

    found = stretches.mapInArrow(partial(_found_nodes, most_turns=MOST_TURNS), "g bigint, h bigint, parent_g bigint, parent_h bigint, depth bigint, "
                                                 "tokens bigint, conv_id bigint, n_convs bigint")
    nodes = kept(spark, found.groupBy(*_KEY).agg(
        *[F.min(c).alias(c) for c in ("parent_g", "parent_h", "depth", "tokens", "conv_id")], F.sum("n_convs").alias("n_convs")), "nodes")
    parent = [F.col(f"parent_{k}").alias(k) for k in _KEY]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = kept(spark, nodes.join(children, _KEY, "left").fillna(0, ["n_children"]), "nodes")

    last = stretches.select("conv_id", *[F.aggregate(k, F.col(f"start_{k}"), lambda x, y: x.bitwiseXOR(y)).alias(k) for k in _KEY],
                            "stretch").groupBy("conv_id").agg(F.max_by(F.struct(*_KEY), "stretch").alias("_end")).select("conv_id", "_end.*")
    ends = last.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id").mapInArrow(_ends, "g bigint, h bigint, ends_sha256 string")
    above = nodes.select(*[F.col(k).alias(f"parent_{k}") for k in _KEY], F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(_subtree_sums(stretches, nodes), _KEY).join(ends, _KEY, "left").join(above, ["parent_g", "parent_h"], "left")
    return whole.select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
                        "n_children", *_SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
