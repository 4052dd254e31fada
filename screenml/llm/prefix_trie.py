"""The trie of conversation prefixes: which conversations share their first turns, and what that saves.

A node stands for a distinct sequence of first turns. Conversations are written as
paths of turn digests and dealt to shards by ranges of (path, id), so the members
of a node are neighbours. A node that reaches over several shards lies on the path
of a splitter, the conversation at which two ranges meet. The trie of the splitters'
paths, the skeleton, is small (at most one path for each shard) and goes to every
task. Each shard walks its sorted paths and finishes all nodes that are not in the
skeleton; of those that are, it gives its share, and the shares are added up.

Copies of one conversation are split by id like anything else. Only the digest of
the ids that end at a node has to read them in order; they pass through one task in
pieces of bounded size.

Null roles and texts count as empty, null turns as a turn with neither, a null list
of turns as an empty one. Such a conversation belongs to the root alone. Rows
without an id are left out. Rows that repeat an id count as further members, in the
order of their turns. An empty table has no nodes, not even a root. One task holds
the path of a conversation, 20 bytes a turn.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from screenml.llm.staging import stage

STEP = 16
#: Turns of one shard, about, where there is more than one for each shuffle partition.
SHARD_TURNS = 1_000_000
#: Conversations drawn for each splitter.
DRAWN = 32
#: Characters of ids that travel in one row.
IDS_CHARS = 1 << 20

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends_sha256 string"
#: ``above`` is the parent's number where that is in the skeleton, ``node`` the number of a skeleton node.
_WALKED = f"{_NODE}, above long, node long, chars long, shard long, piece long, ends string"
_COLUMNS = [c.split()[0] for c in _WALKED.split(", ")]


def _paths(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """``id``, ``path`` (the turns' digests in a row) and ``sizes`` (each turn's text in code points)."""
    own = F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = lambda t: F.md5(F.concat_ws(":", F.char_length(role(t)), role(t), text(t)).cast("binary"))
    return conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.unhex(F.array_join(F.transform(own, digest), "")).alias("path"),
        F.transform(own, lambda t: F.char_length(text(t))).alias("sizes"))


def _splitters(paths: DataFrame, shards: int, rows: int) -> list[tuple[bytes, int]]:
    """Conversations that cut the sorted table into ranges of about equal size, from a sample of bounded size."""
    share = min(1.0, DRAWN * shards / max(rows, 1))
    drawn = paths.where(F.pmod(F.xxhash64("path", "id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("path", "id")
    found = sorted((bytes(r["path"]), r["id"]) for r in drawn.collect())
    return sorted({found[len(found) * i // shards] for i in range(1, shards)}) if found else []


class Skeleton:
    """Trie of the splitters' paths. Node 0 is the root, and parents have smaller numbers than their children."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.parent, self.depth = [-1], [0]
        self.steps: dict[tuple[int, bytes], int] = {}
        for path, _ in splitters:
            node = 0
            for at in range(0, len(path), STEP):
                step = (node, path[at : at + STEP])
                if step not in self.steps:
                    self.steps[step] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(at // STEP + 1)
                node = self.steps[step]


class _Open:
    """A node whose members are being read."""

    __slots__ = ("least", "members", "children", "leaves", "saved", "chars", "node", "ends", "ids", "ids_chars", "pieces", "waiting")

    def __init__(self, chars: int, node: int):
        self.least, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.chars, self.node = chars, node
        self.ends, self.ids, self.ids_chars, self.pieces, self.waiting = None, [], 0, 0, []


def _walk(skeleton: Skeleton):
    """Reads sorted paths shard by shard; returns finished nodes, and the shares and ids of skeleton nodes."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        nodes: list[_Open] = []
        shard, before = -1, b""

        def send_ids(top: _Open) -> None:
            out.append((*[None] * 9, top.node, None, shard, top.pieces, ",".join(top.ids)))
            top.ids, top.ids_chars, top.pieces = [], 0, top.pieces + 1

        def close() -> None:
            top, depth = nodes.pop(), len(nodes)
            above = nodes[-1] if nodes else None
            if above:
                above.members += top.members
                above.least = top.least if above.least is None else min(above.least, top.least)
            if top.node >= 0:
                if top.ids:
                    send_ids(top)
                out.append((top.least, depth, None, top.members, top.children, top.leaves, top.saved, None, None, top.node, top.chars, shard, None, None))
                return
            out.extend((*w[:2], top.least, *w[3:]) for w in top.waiting)
            leaves, saved = top.leaves or 1, top.saved + (top.members - 1) * top.chars
            above.children += 1
            above.leaves += leaves
            above.saved += saved
            ends = (top.ends or hashlib.sha256()).hexdigest()
            row = (top.least, depth, None, top.members, top.children, leaves, saved, ends, above.node if above.node >= 0 else None, *[None] * 5)
            (above.waiting if above.node < 0 else out).append(row)

        for batch in batches:
            for number, key, path, sizes in zip(batch["shard"].tolist(), batch["id"].tolist(), batch["path"], batch["sizes"], strict=True):
                if number != shard:
                    while nodes:
                        close()
                    shard, before = number, b""
                    nodes.append(_Open(0, 0))
                shared, most = 0, min(len(before), len(path))
                if path == before:
                    shared = most
                while shared < most and path[shared : shared + STEP] == before[shared : shared + STEP]:
                    shared += STEP
                while len(nodes) > shared // STEP + 1:
                    close()
                for at in range(shared, len(path), STEP):
                    above = nodes[-1].node
                    node = skeleton.steps.get((above, path[at : at + STEP]), -1) if above >= 0 else -1
                    nodes.append(_Open(int(sizes[at // STEP]), node))
                top, before = nodes[-1], path
                top.members += 1
                top.least = key if top.least is None else min(top.least, key)
                if top.node >= 0:
                    top.ids.append(str(key))
                    top.ids_chars += len(top.ids[-1]) + 1
                    if top.ids_chars >= IDS_CHARS:
                        send_ids(top)
                elif top.ends is None:
                    top.ends = hashlib.sha256(str(key).encode())
                else:
                    top.ends.update(b",%d" % key)
            yield pd.DataFrame(out, columns=_COLUMNS, dtype=object)
            out = []
        while nodes:
            close()
        yield pd.DataFrame(out, columns=_COLUMNS, dtype=object)

    return walk


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each skeleton node's ids; the pieces come in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for number, ends in zip(batch["node"].tolist(), batch["ends"], strict=True):
            if number != node:
                if node is not None:
                    out.append((node, digest.hexdigest()))
                node, digest = number, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def _reduced(spark: SparkSession, walked: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The skeleton's nodes with ``node``, their number, from the shards' shares."""
    shares = walked.where("node is not null and ends is null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
    found = {r["node"]: r.asDict() for r in shares.collect()}  # no more than the skeleton has
    rows = []
    for node in sorted(found, reverse=True):  # children first
        own, above = found[node], found.get(skeleton.parent[node])
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved"] += (own["n_convs"] - 1) * own["chars"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += own["n_leaves"]
            above["saved"] += own["saved"]
        rows.append((own["conv_id"], skeleton.depth[node], above and above["conv_id"],
                     *[own[c] for c in ("n_convs", "n_children", "n_leaves", "saved")], node))
    nodes = spark.createDataFrame(rows, "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, node long")
    ends = (walked.where("ends is not null").select("node", "shard", "piece", "ends").repartition("node")
            .sortWithinPartitions("node", "shard", "piece").mapInPandas(_digest_ids, "node long, ends_sha256 string"))
    return nodes.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie.

    ``conversations`` has an id and an array of turns with ``role`` and ``text``.
    ``conv_id`` is a node's smallest member and ``parent_conv_id`` its parent's
    (null for the root), ``depth`` the number of turns, ``n_convs`` the members,
    ``n_children`` the children, ``n_leaves`` the childless nodes from here down,
    ``saved`` the code points that are stored once instead of once for each member,
    from here down, and ``ends_sha256`` the digest of the members without further
    turns (their ids in ascending order, joined by commas).
    """
    spark = conversations.sparkSession
    paths = stage(_paths(conversations, key, turns), "paths")
    rows, total = paths.agg(F.count("*"), F.sum(F.size("sizes"))).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (total or 0) // shard_turns)
    splitters = _splitters(paths, shards, rows)
    skeleton = Skeleton(splitters)
    cuts, shared = spark.sparkContext.broadcast(splitters), spark.sparkContext.broadcast(skeleton)

    @pandas_udf("int")
    def shard_of(path: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts.value, (p, i)) for p, i in zip(path, own.tolist(), strict=True)], dtype="int32")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _walk(shared.value)(batches)

    dealt = paths.withColumn("shard", shard_of("path", "id")).repartitionById(len(splitters) + 1, F.col("shard"))
    walked = stage(dealt.sortWithinPartitions("shard", "path", "id").mapInPandas(walk, _WALKED), "walked")
    reduced = stage(_reduced(spark, walked, skeleton), "skeleton")
    names = [c.split()[0] for c in _NODE.split(", ")]
    above = reduced.select(F.col("node").alias("above"), F.col("conv_id").alias("_parent"))
    finished = (walked.where("node is null").join(F.broadcast(above), "above", "left")
                .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")))
    return finished.select(*names).unionByName(reduced.select(*names))
