"""The trie of conversation prefixes, and what sharing its nodes would save.

Conversations that begin with the same turns share the nodes of those turns.
Each distinct prefix is a node, named by a digest of its turns.  The nodes are
dealt to shards that hold whole subtrees; in a shard, a minimal perfect hash
gives every node its slot in flat arrays, and totals are added up from the
deepest nodes to their parents' slots.  The few nodes with too much below them
for a shard form the trunk, which is added up last in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.frames import saved

#: Conversation ids whose list is joined to one text before it is hashed.
IDS_PER_BLOCK_BITS = 12
#: Shard number of the trunk's nodes.
TRUNK = -1
TURNS = "array<struct<role: string, text: string>>"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id, turns``, from rows ``conv_id, turn, role, text``.

    Turns are in order of ``turn``, null first, and ties in order of role and
    text.  A null role or text becomes empty; rows without ``conv_id`` are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns.alias("turns"))


def prefix_digests(conversations: pa.Array) -> pa.Array:
    """For each turn, the digest of the conversation up to it, as two numbers, and the bytes of its text."""
    digests, sizes, offsets = [], [], [0]
    for turns in conversations:
        digest = b""
        for turn in turns.as_py() or []:
            role, text = ((turn[k] or "").encode() for k in ("role", "text"))
            digest = hashlib.blake2b(b"%b%d:%b%b" % (digest, len(role), role, text), digest_size=16).digest()
            digests.append(digest)
            sizes.append(len(text))
        offsets.append(len(sizes))
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    steps = pa.StructArray.from_arrays([pa.array(high), pa.array(low), pa.array(sizes, pa.int64())], ["high", "low", "bytes"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps)


class PrefixSlots:
    """A minimal perfect hash of distinct digests: each has a slot of its own, below their number.

    On each level, a digest that meets no other in a table of twice the room is
    settled, and the others go on to the next level.  The digest in a slot is
    compared when it is looked up, so digests from elsewhere are not mistaken.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.digests = np.empty_like(digests)
        left, taken = digests, 0
        while len(left):
            if len(self.levels) == 99:
                raise ValueError("two different prefixes have one digest")
            at = self.places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            settled = alone[at]
            self.digests[slots[at[settled]]] = left[settled]
            self.levels.append(slots)
            left, taken = left[~settled], taken + int(alone.sum())

    @staticmethod
    def places(digests: np.ndarray, level: int, room: int) -> np.ndarray:
        high, low = digests.view(np.uint64).T
        mixed = (high ^ (low >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level) + low * np.uint64(2 * level + 1)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(room)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that have none."""
        found = np.full(len(digests), -1)
        for level, slots in enumerate(self.levels):
            found = np.where(found < 0, slots[self.places(digests, level, len(slots))], found)
        return np.where((self.digests[found] == digests).all(axis=1), found, -1)


NODE_COLUMNS = ("high", "low", "parent_high", "parent_low", "depth", "bytes", "shard", "top", "above")
TOTALS = "high bigint, low bigint, parent_high bigint, parent_low bigint, top boolean, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def add_up(nodes: pa.Table) -> pa.Table:
    """Totals of every node's subtree, for nodes whose subtrees are here or already added up (``more_...``)."""
    digests = lambda high, low: np.ascontiguousarray(np.stack([nodes[high].to_numpy(), nodes[low].to_numpy()], axis=1))
    own = digests("high", "low")
    slots = PrefixSlots(own)
    at_slot = np.argsort(slots.find(own))
    nodes = nodes.take(at_slot)
    value = lambda name: nodes[name].to_numpy()
    depth, conv_id, n_convs = value("depth"), value("conv_id"), value("n_convs")
    parent = np.where(depth > 0, slots.find(digests("parent_high", "parent_low")), -1)
    children, leaves = value("more_children").copy(), value("more_leaves").copy()
    tokens = value("more_saved") + (n_convs - 1) * value("bytes")
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        leaves[level[children[level] == 0]] = 1
        level = level[parent[level] >= 0]
        np.add.at(children, parent[level], 1)
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(tokens, parent[level], tokens[level])
    above = np.where(parent >= 0, conv_id[parent], value("above"))
    columns = [*(nodes[c] for c in ("high", "low", "parent_high", "parent_low", "top", "conv_id", "depth")), above, n_convs, children, leaves, tokens]
    return pa.table(columns, names=[c.split()[0] for c in TOTALS.split(", ")])


def list_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from blocks of them in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch[c].to_pylist() for c in ("high", "low", "ids")), strict=True):
            if (high, low) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256()
            digest.update(ids.encode())
        yield ended(done)
    yield ended([(*node, digest.hexdigest())] if node else [])


def ended(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    high, low, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(digest, pa.string())], ["high", "low", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (``conv_id, turns``, ids not repeated).

    A node is a distinct sequence of first turns (role and text), and its
    members are the conversations that start with it; all start with the root,
    which has no turn.  Returns, per node:

    * ``conv_id``, its smallest member, and ``depth``, its turns, which together
      name the node; ``parent_conv_id``, the parent's (null for the root);
    * ``n_convs`` members, ``n_children``, and ``n_leaves``, the childless nodes
      of its subtree, itself included;
    * ``saved_tokens``: over the subtree, the bytes of each node's last text
      times its members but one, which is what a shared prefix cache saves;
    * ``ends_sha256``, a digest of the members that have no further turn: their
      ids in order, joined by commas.

    Null turns are none, and a null role or text is empty.  Without
    conversations there are no nodes.  The driver and each task hold nodes in
    proportion to the square root of all turns, times the longest conversation.
    """
    read = F.arrow_udf(prefix_digests, "array<struct<high: bigint, low: bigint, bytes: bigint>>")
    paths = saved(conversations.select("conv_id", read(F.col("turns").cast(TURNS)).alias("steps")), "trie-paths")
    turns = paths.agg(F.sum(F.size("steps") + 1)).first()[0] or 0
    most = isqrt(turns) + 1
    # At each depth, at most turns / most nodes have more than ``most`` turns at or below them.
    below = F.size("steps") - F.col("depth")
    steps = paths.select("conv_id", "steps", F.posexplode("steps").alias("depth", "s")).select("conv_id", "s.high", "s.low", below.alias("below"))
    heavy = steps.groupBy("high", "low").agg(F.sum("below").alias("below"), F.min("conv_id").alias("conv_id")).where(F.col("below") > most)
    trunk = {(r.high, r.low): r.conv_id for r in heavy.collect()}
    first = paths.agg(F.min("conv_id")).first()[0]

    @F.arrow_udf("array<struct<{}>>".format(", ".join(f"{c}: {'boolean' if c == 'top' else 'bigint'}" for c in NODE_COLUMNS)))
    def placed(paths: pa.Array) -> pa.Array:
        """The nodes of each conversation, root first, with their shards; ``top`` ones hang on the trunk node of ``above``."""
        out = []
        for path in paths:
            parent, above, shard = (0, 0), first, TRUNK
            nodes = [(0, 0, 0, 0, 0, 0, TRUNK, False, 0)]
            for depth, step in enumerate(path.as_py(), 1):
                node, top = (step["high"], step["low"]), False
                if shard == TRUNK and node not in trunk:
                    shard, top = (node[0] ^ node[1]) % most, True
                nodes.append((*node, *parent, depth, step["bytes"], shard, top, above if top else 0))
                parent, above = node, trunk.get(node)
            out.append([dict(zip(NODE_COLUMNS, n, strict=True)) for n in nodes])
        return pa.array(out, pa.list_(pa.struct([(c, pa.bool_() if c == "top" else pa.int64()) for c in NODE_COLUMNS])))

    members = paths.select("conv_id", F.inline(placed("steps")))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("more_children", "more_leaves", "more_saved")]
    nodes = saved(members.groupBy(*NODE_COLUMNS).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "trie-nodes")
    sharded = saved(nodes.where(F.col("shard") != TRUNK).select("*", *nothing).groupBy("shard").applyInArrow(add_up, TOTALS), "trie-shards")
    sums = (F.count("*").alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    hanging = sharded.where("top").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(*sums)
    top = nodes.where(F.col("shard") == TRUNK).join(hanging, ["high", "low"], "left").fillna(0, ["more_children", "more_leaves", "more_saved"])
    totals = sharded.unionByName(top.groupBy("shard").applyInArrow(add_up, TOTALS))

    last = F.coalesce(F.get("steps", F.size("steps") - 1), F.struct(F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("bytes")))
    ends = paths.select("conv_id", last.alias("last")).groupBy("last.high", "last.low", F.shiftright("conv_id", IDS_PER_BLOCK_BITS).alias("block"))
    blocks = ends.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = blocks.repartition("high", "low").sortWithinPartitions("high", "low", "block").mapInArrow(list_digests, "high bigint, low bigint, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    return totals.join(ends, ["high", "low"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
