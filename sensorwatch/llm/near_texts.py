"""Near-duplicate texts, by a chosen-path similarity join.

Documents are sets of five-word shingles.  In each of a few independent trees,
a document follows the paths that its minwise tokens choose: documents with the
same token at a path's next coordinate go on together, so similar sets stay
together and others part.  A node is split until it is small; the documents in
a small node are compared with each other, first by their signatures and then
by their full sets.  Copies with equal sets travel as one.

Near copies share most of their nodes.  Two documents are therefore compared in
the first node that they share only, and not at all once they are connected.

Near copies of one text do not part, however many there are.  Such a crowded
node is compared in blocks; members that this leaves outside the node's largest
group meet its best linked members and, if still apart, all its members.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.components import connected_components, local_roots
from sensorwatch.llm.frames import free_name, saved
from sensorwatch.sources.tables import read_table

SHINGLE_WORDS = 5
TREES = 3
BRANCHES = 2  #: paths that a document follows from each node
LEVELS = 3
#: Minwise tokens that choose paths, one for each branch that a node can have.
PATH_TOKENS = TREES * LEVELS * BRANCHES
#: Minwise tokens of which a signature keeps a byte each.
COORDINATES = 128
#: Documents compared with each other in one node or block, and texts fetched at once.
NODE_SIZE = 200
#: Documents whose signatures are compared at once.
CELL_SIZE = 1000
PIVOTS = 4
HUBS = 16
REMEMBERED_WORDS = 700_000

_random = np.random.default_rng(20_240_607)
MULTIPLIERS = _random.integers(1 << 62, (1 << 63) - 1, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(1 << 62, (1 << 63) - 1, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text, A-Z as a-z.

    A text of fewer words than a shingle is one shingle, one without words none.
    """
    words = text.lower().split()  # both know ASCII only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    long = min(len(words), SHINGLE_WORDS)
    total = np.full(len(words) - long + 1, long * int(PLACES[-1]) % (1 << 64), np.uint64)
    for i in range(long):
        mixed = hashes[i : len(hashes) - long + 1 + i] * PLACES[i]
        total += mixed ^ (mixed >> np.uint64(29))
    total ^= total >> np.uint64(32)
    total *= PLACES[0]
    return np.unique(total ^ (total >> np.uint64(29)))


def minwise(hashes: np.ndarray) -> np.ndarray:
    """The set's minwise token at each coordinate."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 1024):
        least = np.minimum(least, (hashes[i : i + 1024] * MULTIPLIERS[:, None]).min(axis=1))
    return least >> np.uint64(12)  # the highest bits of a minimum tell little


def least_shared(percent: int) -> int:
    """Coordinates that two sets linked at ``percent`` share, but for a chance of about one in 10,000."""
    share = percent / 100
    return int(COORDINATES * share - 4 * (COORDINATES * share * (1 - share)) ** 0.5)


def set_sketches(texts: pa.Array) -> pa.Array:
    sizes, keys, tokens, signatures = [], [], [], []
    for text in texts.cast(pa.binary()):
        own = shingles(text.as_py() or b"")
        least = minwise(own)
        sizes.append(len(own))
        keys.append(xxhash.xxh3_128_digest(own.tobytes()))
        tokens.append(least[:PATH_TOKENS].astype(np.uint32).view(np.int32))
        signatures.append((least >> np.uint64(16)).astype(np.uint8).tobytes())
    flat = pa.array(np.concatenate(tokens) if tokens else np.empty(0, np.int32))
    offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * PATH_TOKENS)
    columns = {"n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()), "tokens": pa.ListArray.from_arrays(offsets, flat), "signature": pa.array(signatures, pa.binary())}
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def met_before(leaves: pa.ListArray, place: int) -> np.ndarray:
    """Which members share a leaf before ``place``, as a matrix."""
    numbers = leaves.flatten().to_numpy()
    owner = np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy())[numbers < place]
    _, column, holders = np.unique(numbers[numbers < place], return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    held = np.zeros((len(leaves), int((holders > 1).sum())), np.float32)
    held[owner[shared], (np.cumsum(holders > 1) - 1)[column[shared]]] = 1
    return held @ held.T > 0


def likely_groups(nodes: pa.Array, least: int) -> pa.Array:
    """Finds groups of a node's members that may hold linked sets, each of NODE_SIZE or fewer.

    Members are ``id, component, place, leaves, signature``.  Those of one
    component are known to be connected and not compared, nor are those that
    share one of their ``leaves`` before the node's ``place``.
    """
    out = []
    for node in nodes:
        ids, first = np.unique(node.values.field("id").to_numpy(), return_index=True)
        members = node.values.take(pa.array(first))
        component = members.field("component").to_numpy()
        signatures = np.frombuffer(b"".join(members.field("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        shared = np.zeros((len(ids), len(ids)), np.uint8)
        for column in np.ascontiguousarray(signatures.T):
            shared += column[:, None] == column
        likely = (shared >= least) & (component[:, None] != component)
        if likely.any():
            likely &= ~met_before(members.field("leaves"), members.field("place")[0].as_py())
        roots = local_roots(likely)
        groups = []
        for root in np.unique(roots[likely.any(axis=1)]):
            group = np.flatnonzero(roots == root)
            parts = [group] if len(group) <= NODE_SIZE else np.array_split(group, -(-len(group) // (NODE_SIZE // 2)))
            for i, part in enumerate(parts):
                for other in parts[i:]:
                    pairs = likely[np.ix_(part, other)]
                    if pairs.any():
                        groups.append(ids[np.union1d(part[pairs.any(axis=1)], other[pairs.any(axis=0)])].tolist())
        out.append(groups)
    return pa.array(out, pa.list_(pa.list_(pa.int64())))


def linked_sets(group: pa.Table, percent: int) -> pa.Table:
    """For the texts of a group, the smallest id that each is connected with and its number of links, compared by full sets."""
    texts = dict(zip(group["id"].to_pylist(), group["text"].cast(pa.binary()).to_pylist(), strict=True))
    ids = np.array(sorted(texts), dtype=np.int64)
    sets = [shingles(texts[i]) for i in ids]
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(ids), len(ids)))
    step = max(256, 4_000_000 // len(ids))
    for start in range(0, int(column[-1]) + 1, step):
        a, b = np.searchsorted(column, [start, start + step])
        held = np.zeros((len(ids), min(step, int(column[-1]) + 1 - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    roots = local_roots(linked)
    links = linked.sum(axis=1) - 1
    met = links > 0
    return pa.table({"id": ids[met], "root": ids[roots[met]], "links": links[met]})


def path_leaves(sets: DataFrame) -> DataFrame:
    """The last node of each path that a set follows: ``node, id, count, first``.

    ``first`` marks the leaves of one path, of which each set has one at most.
    Leaves are numbered so that the small ones of that path come first, then the
    other small ones, then those that are still crowded.  Leaves of one member
    are left out.
    """

    def branch(members: DataFrame, level: int) -> DataFrame:
        """Each member's next nodes, by its tokens at the coordinates that its tree has for this level."""
        paths = []
        for tree in range(TREES):
            for b in range(BRANCHES):
                at = (tree * LEVELS + level) * BRANCHES + b
                first = F.col("first") if tree == b == 0 else F.lit(False)
                step = F.struct(F.lit(tree).alias("tree"), F.xxhash64("node", F.lit(at), F.col("tokens")[at]).alias("node"), first.alias("first"))
                paths.append(F.when(F.col("tree").isNull() | (F.col("tree") == tree), step))
        steps = members.withColumn("step", F.explode(F.filter(F.array(*paths), lambda s: s.isNotNull())))
        return steps.select("id", "step.*")

    tokens = sets.select("id", "tokens")
    members = branch(tokens.withColumns({"tree": F.lit(None).cast("int"), "node": F.lit(0).cast("long"), "first": F.lit(True)}), 0)
    leaves = []
    for level in range(LEVELS):
        if level:  # saved, else counting and joining would each follow the paths of the crowded nodes
            members = saved(branch(members.join(tokens, "id"), level), "near-text-paths")
        sizes = members.groupBy("node").count().where("count > 1")
        members = saved(members.join(sizes, "node"), "near-text-nodes")
        leaves.append(members.where(F.col("count") <= NODE_SIZE))
        members = members.where(F.col("count") > NODE_SIZE)
    order = F.when(F.col("count") > NODE_SIZE, 2 << 61).when(F.col("first"), 0).otherwise(1 << 61)
    return reduce(DataFrame.unionByName, leaves, members).select((order + F.shiftrightunsigned("node", 3)).alias("node"), "id", "count", "first")


def in_blocks(members: DataFrame, guests: DataFrame, room: int) -> DataFrame:
    """Deals crowded nodes' members to random blocks, other ones in each node: ``node, id, place``.

    The node's ``guests`` (``node, count, guests``) join every block, so that no block stands alone.
    """
    blocks = F.ceil(F.col("count") / (NODE_SIZE - room)).cast("int")
    block = lambda number: F.xxhash64("node", number).alias("node")
    spread = members.select(block(F.pmod(F.xxhash64("id", "node"), blocks).cast("int")), "id")
    guests = guests.select("node", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("number"), "guests").select(block(F.col("number")), F.inline("guests"))
    return spread.unionByName(guests.select("node", "id")).withColumn("place", F.lit(0).cast("long"))


def with_pivots(crowded: DataFrame) -> DataFrame:
    """Blocks of the crowded nodes, each with a few random members of its node."""
    pivots = F.array(*(F.min(F.struct(F.xxhash64("id", "node", F.lit(i)).alias("order"), "id")) for i in range(PIVOTS)))
    return in_blocks(crowded, crowded.groupBy("node").agg(F.first("count").alias("count"), pivots.alias("guests")), PIVOTS)


def with_hubs(crowded: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks of the members that are apart, each with the best linked member of every random part of its node.

    The original of many copies is linked with all copies in its own block, and so stands out.
    """
    ranked = crowded.join(links.groupBy("id").agg(F.max("links").alias("links")), "id")
    part = F.pmod(F.xxhash64("id"), F.lit(HUBS))
    hubs = F.array(*(F.max(F.struct(F.when(part == i, F.col("links")).alias("order"), "id")) for i in range(HUBS)))
    return in_blocks(crowded.where("apart"), ranked.groupBy("node").agg(F.first("count").alias("count"), hubs.alias("guests")), HUBS)


def with_all(crowded: DataFrame) -> DataFrame:
    """Cells in which each member that is apart meets every member of its node: ``node, id, place``, the latter the node itself."""
    blocks = lambda size: F.ceil(F.col(size) / (CELL_SIZE // 2)).cast("int")
    own = lambda size: F.pmod(F.xxhash64("id", "node"), blocks(size)).cast("int")
    every = lambda size: F.explode(F.sequence(F.lit(0), blocks(size) - 1))
    members = crowded.join(crowded.where("apart").groupBy("node").agg(F.count("*").alias("n_apart")), "node")
    rows = members.where("apart").select("*", own("n_apart").alias("row"), every("count").alias("column"))
    columns = members.select("*", own("count").alias("column"), every("n_apart").alias("row"))
    return rows.unionByName(columns).select(F.xxhash64("node", "row", "column").alias("node"), "id", F.col("node").alias("place"))


def mark_apart(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Adds ``apart``: whether a member is outside the largest component of its node."""
    placed = crowded.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = placed.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    return saved(placed.join(largest, "node").select(*crowded.columns, (F.col("component") != F.col("largest")).alias("apart")), "near-text-apart")


def near_text_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups documents linked by near-equal shingle sets.

    Two documents are linked if their sets share ``percent`` of their union or
    more; links found by the trees are confirmed on the full sets.  Returns a
    row per input row: ``doc_id, n_shingles, component_id`` (the smallest id
    reachable by links) and ``kept`` (whether that is its own).

    Null and wordless texts have no shingles and no links.  A row without an id
    is linked with nothing and kept, with a null component.  Rows that repeat an
    id with another text are compared by their own text.
    """
    text = F.coalesce("text", F.lit(""))
    sketch = F.arrow_udf(set_sketches, "struct<n_shingles: bigint, set_key: binary, tokens: array<int>, signature: binary>")(text)
    sketches = saved(docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketch.alias("sketch")).select("doc_id", "text_key", "sketch.*"), "near-text-sketches")
    usable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    one = F.min(F.struct("doc_id", "text_key", "tokens", "signature")).alias("one")
    # Sets are numbered, as two sets can have rows with the same id.
    sets = saved(usable.groupBy("set_key").agg(one).select(F.monotonically_increasing_id().alias("id"), "set_key", "one.*"), "near-text-sets")
    leaves = path_leaves(sets)
    followed = leaves.groupBy("id").agg(F.collect_list("node").alias("leaves"))
    signed = saved(sets.select("id", "doc_id", "text_key", "signature").join(followed, "id"), "near-text-signed")
    likely = F.arrow_udf(lambda nodes: likely_groups(nodes, least_shared(percent)), "array<array<bigint>>")

    def confirmed(nodes: DataFrame, components: DataFrame | None = None) -> DataFrame:
        """Links between the members of each node that ``components`` do not connect: ``id, root, links``."""
        if components is None:
            nodes = nodes.withColumn("component", F.col("id"))
        else:
            nodes = nodes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
            parted = nodes.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            nodes = nodes.join(parted, "node", "left_semi")
        nodes = nodes.join(signed, "id").groupBy("node").agg(F.collect_list(F.struct("id", "component", "place", "leaves", "signature")).alias("members"))
        groups = nodes.select(F.explode(likely("members")).alias("ids")).distinct()
        members = saved(groups.select(F.xxhash64("ids").alias("part"), F.explode("ids").alias("id")), "near-text-groups")
        wanted = members.select("id").distinct().join(signed, "id").select("id", "doc_id", "text_key")
        texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").join(wanted, ["doc_id", "text_key"]).select("id", "text")
        links = members.join(texts, "id").groupBy("part").applyInArrow(lambda group: linked_sets(group.select(["id", "text"]), percent), "id bigint, root bigint, links bigint")
        return saved(links, "near-text-links")

    crowded = leaves.where(F.col("count") > NODE_SIZE)
    small = leaves.where(F.col("count") <= NODE_SIZE).select("node", "id", F.col("node").alias("place"), "first")
    links = confirmed(small.where("first").drop("first").unionByName(with_pivots(crowded.where("first"))))
    components = connected_components(links.select("id", "root"))
    members = mark_apart(crowded, components)
    others = small.where("NOT first").drop("first").unionByName(with_hubs(members, links))
    components = connected_components(components.unionAll(confirmed(others, components).select("id", "root")))
    members = mark_apart(crowded, components)
    if not members.where("apart").isEmpty():
        components = connected_components(components.unionAll(confirmed(with_all(members), components).select("id", "root")))

    placed = sets.join(components, "id", "left").select("set_key", "doc_id", F.coalesce("component", "id").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    reached = placed.join(smallest, "component").select("set_key", "component_id")
    found = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_key")).alias("set_key")).join(reached, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_texts(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near copies, with all columns of ``docs``.

    The one with the smallest id stays.  Rows that repeat its id stay too.
    """
    name = free_name(docs, "dropped_id")
    dropped = near_text_groups(docs, percent).where("NOT kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped[name], "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_text_groups(read_table(spark, folder, "documents"))
