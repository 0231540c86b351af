"""The tree of what conversations begin with: which share their first turns, and
how much text a cache of shared beginnings saves.

Conversations are sorted by their turns and cut into shards of neighbours. A
shard's tree is a string of balanced parentheses, one pair for each node, in
which a subtree is the stretch from a parenthesis to its close. The closes are
found in a tree of block minima of the excess of open over closed ones; ranks of
``()`` count leaves, and running sums over the nodes give savings.

Only the beginnings of a shard's first and last conversation (its spine) can go
on in another shard. They are merged by a digest of their turns; all other nodes
are final where they are made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.tables import stored

ship_with_tasks(__name__)

#: Turns in a shard, about.
SHARD_TURNS = 250_000


class Parentheses:
    """Balanced parentheses; ``opens`` is true for each open one."""

    #: Places that one entry of the next level covers.
    WIDTH = 64

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.open_at = np.flatnonzero(opens)
        self.levels = [np.cumsum(np.where(opens, 1, -1), dtype=np.int64)]
        while len(self.levels[-1]) > 1:
            last = self.levels[-1]
            padded = np.full(-(-len(last) // self.WIDTH) * self.WIDTH, np.iinfo(np.int64).max)
            padded[: len(last)] = last
            self.levels[-1] = padded
            self.levels.append(padded.reshape(-1, self.WIDTH).min(axis=1))
        pairs = np.append(opens[:-1] & ~opens[1:], False)
        self.pairs_before = np.concatenate([[0], np.cumsum(pairs)])

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses opened ``at`` these places close: the next
        place with less excess."""
        below = self.levels[0][at] - 1
        place, height = at + 1, np.zeros(len(at), np.int64)
        waiting = np.arange(len(at))
        for k, level in enumerate(self.levels):  # up, until an entry's minimum is low enough
            height[waiting] = k
            up = []
            while len(waiting):
                waiting = waiting[level[place[waiting]] > below[waiting]]
                place[waiting] += 1
                edge = place[waiting] % self.WIDTH == 0
                up.append(waiting[edge])
                waiting = waiting[~edge]
            waiting = np.concatenate(up) if up else waiting
            place[waiting] //= self.WIDTH
        for k in range(len(self.levels) - 1, 0, -1):  # and down to the first such place
            inside = np.flatnonzero(height == k)
            place[inside] *= self.WIDTH
            height[inside] = k - 1
            while len(inside):
                inside = inside[self.levels[k - 1][place[inside]] > below[inside]]
                place[inside] += 1
        return place

    def leaves_between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of ``()`` from each start to each end."""
        return self.pairs_before[end] - self.pairs_before[start]


def least_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[start:end]`` for many stretches, none of them empty."""
    rows = [values]
    while 2 ** len(rows) <= len(values):
        half = 2 ** (len(rows) - 1)
        rows.append(np.minimum(rows[-1][:-half], rows[-1][half:]))
    out = np.empty(len(start), values.dtype)
    size = np.frexp(end - start)[1] - 1  # the power of two that fits in
    for k, row in enumerate(rows):
        own = size == k
        out[own] = np.minimum(row[start[own]], row[end[own] - 2**k])
    return out


def _shared_turns(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many turns each conversation begins with as the one before does."""
    length = np.diff(first)
    both = np.minimum(length[1:], length[:-1])
    row = np.repeat(np.arange(1, len(length)), both)
    place = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    other = np.flatnonzero((keys[first[row] + place] != keys[first[row - 1] + place]).any(axis=1))
    rows, at = np.unique(row[other], return_index=True)
    shared = np.concatenate([[0], both])
    shared[rows] = place[other[at]]
    return shared


def _prefix_digests(keys: np.ndarray) -> list[bytes]:
    """A digest for each beginning of one conversation, the empty one first."""
    state = hashlib.blake2b(digest_size=16)
    out = [state.digest()]
    for key in keys:
        state.update(key.tobytes())
        out.append(state.digest())
    return out


SHARD_NODES = (
    "shard int, slot bigint, depth bigint, conv_id bigint, parent_slot bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved bigint, text_bytes bigint, ends string, ends_sha256 string, side int, key binary, parent_key binary"
)


def shard_nodes(conv: np.ndarray, first: np.ndarray, keys: np.ndarray, text_bytes: np.ndarray) -> dict[str, list | np.ndarray]:
    """The nodes of a shard, parents first. The turns of conversation i, in
    sorted order, are those numbered ``first[i]`` to ``first[i + 1]``.

    Spine nodes have a ``key``, ``side`` 0 if they begin all of the shard's
    conversations, 1 the first and 2 the last one; their children, leaves and
    savings leave out other spine nodes.
    """
    length, shared = np.diff(first), _shared_turns(keys, first)
    new = length - shared
    closed = np.concatenate([[0], length[:-1] - shared[1:]])
    runs = np.stack([closed, new], axis=1).ravel()
    tree = Parentheses(np.concatenate([[True], np.repeat(np.tile([False, True], len(conv)), runs), np.zeros(length[-1] + 1, bool)]))
    opened = tree.open_at
    closes = tree.find_close(opened)
    node, n = np.arange(len(opened)), len(opened)
    after = node + (closes - opened + 1) // 2  # the first node past the subtree
    depth = tree.levels[0][opened] - 1
    row = np.repeat(np.arange(len(conv)), new)
    size = np.concatenate([[0], text_bytes[first[row] + depth[1:] - 1]])
    by_depth = np.sort(depth * n + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * n + node) - 1] % n
    parent[0] = -1

    ends = np.bincount(np.cumsum(new), minlength=n)  # conversations that end at a node
    ended = np.concatenate([[0], np.cumsum(ends)])
    start, stop = ended[node], ended[after]
    n_convs, smallest = stop - start, least_between(conv, start, stop)
    side = np.where(start == 0, np.where(stop == len(conv), 0, 1), np.where(stop == len(conv), 2, 3))
    inner = side == 3

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[after] - sums[node]

    leaf = closes == opened + 1
    leaves = tree.leaves_between(opened, closes) - below(leaf & ~inner)
    ids = conv.astype(str)
    joined = [",".join(ids[a : a + k]) if k else "" for a, k in zip(start.tolist(), ends.tolist(), strict=True)]
    nothing = hashlib.sha256().hexdigest()
    keyed: dict[int, bytes] = {}
    for conversation, sides in ((0, (0, 1)), (len(conv) - 1, (0, 2))):
        spine = np.flatnonzero(np.isin(side, sides))  # one at each depth
        keyed.update(zip(spine.tolist(), _prefix_digests(keys[first[conversation] : first[conversation + 1]]), strict=True))
    free = inner & inner[parent]  # the parent is final too
    return {
        "slot": node, "depth": depth, "conv_id": smallest,
        "parent_slot": [p if i else None for p, i in zip(parent.tolist(), (inner & ~free).tolist(), strict=True)],
        "parent_conv_id": [p if i else None for p, i in zip(smallest[parent].tolist(), free.tolist(), strict=True)],
        "n_convs": n_convs, "n_children": np.bincount(parent[1:][inner[1:]], minlength=n), "n_leaves": leaves,
        "saved": below(np.where(inner, (n_convs - 1) * size, 0)), "text_bytes": size,
        "ends": [e if k and e else None for e, k in zip(joined, (~inner).tolist(), strict=True)],
        "ends_sha256": [(hashlib.sha256(e.encode()).hexdigest() if e else nothing) if i else None for e, i in zip(joined, inner.tolist(), strict=True)],
        "side": side, "key": [keyed.get(k) for k in range(n)], "parent_key": [keyed.get(p) if k in keyed else None for k, p in enumerate(parent.tolist())],
    }


def _turn_lists(conversations: DataFrame, ids: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): two hashes for each turn in order, and the bytes of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    lists = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return lists.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("path"), F.col("turns.size").alias("sizes"))


def _folded_ends(spine: DataFrame) -> DataFrame:
    """(key, ends_sha256): the ids that end at a spine node, digested shard by
    shard as they stream by, so their list is never held as a whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, out = None, None, []
        for batch in batches:
            for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if key == now:
                    state.update(b",")
                else:
                    if now is not None:
                        out.append((now, state.hexdigest()))
                    now, state = key, hashlib.sha256()
                state.update(ends.encode())
        if now is not None:
            out.append((now, state.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in out], pa.binary()), pa.array([h for _, h in out], pa.string())], names=["key", "ends_sha256"])

    chunks = spine.where("ends is not null").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    return chunks.mapInArrow(run, "key binary, ends_sha256 string")


def _merged_spine(spine: DataFrame) -> DataFrame:
    """Spine nodes of all shards, each once, with whole counts."""
    nodes = spine.groupBy("key").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_key", "text_bytes")), F.min("shard").alias("owner"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")))
    children = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("on_spine"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("on_spine", F.lit(0)))
    nodes = stored(nodes.drop("on_spine"), "spine-nodes")
    # What a spine node adds itself counts once, in the first shard that has it, for all nodes above it there.
    adds = nodes.select("key", "owner", F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"), ((F.col("n_convs") - 1) * F.col("text_bytes")).alias("own"))
    placed = spine.select("key", "shard", "side", "depth").join(adds, "key")
    arm = Window.partitionBy("shard", "side").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shard = Window.partitionBy("shard")

    def under(value: str):
        counted = F.when(F.col("shard") == F.col("owner"), F.col(value)).otherwise(0)
        branches = F.sum(F.when(F.col("side") > 0, counted).otherwise(0)).over(shard)
        return F.sum(counted).over(arm) + F.when(F.col("side") == 0, branches).otherwise(0)

    sums = placed.select("key", under("leaf").alias("leaf"), under("own").alias("own")).groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("own").alias("own"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(sums, "key").join(_folded_ends(spine), "key", "left").join(parents, "parent_key", "left")
    return whole.select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved") + F.col("own")).alias("saved"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def prefix_tree(conversations: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each different beginning of the conversations, the empty one
    included: its smallest ``conv_id``, ``depth`` in turns, ``parent_conv_id``,
    ``n_convs`` that begin so, ``n_children``, ``n_leaves``, ``saved_tokens``
    (bytes of text that are there again, over the subtree) and ``ends_sha256`` of
    the ids that end there.

    ``conversations`` has conv_id, turn, role and text; turns are in order of
    turn (null first), then role and a hash of the text. A null role or text is
    empty, and repeated rows are turns of their own. ``ids`` names conversations
    that may have no turns. Rows without conv_id are left out; without any
    conversation there is no node.
    """
    lists = stored(_turn_lists(conversations, ids), "turn-lists")
    turns = lists.agg(F.sum(F.size("sizes"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        path, sizes = (pa.concat_arrays(rows.column(c).chunks) for c in ("path", "sizes"))
        length = sizes.value_lengths().to_numpy(zero_copy_only=False)
        nodes = shard_nodes(
            rows.column("conv_id").to_numpy(), np.concatenate([[0], np.cumsum(length)]).astype(np.int64),
            path.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2), sizes.flatten().to_numpy(zero_copy_only=False))
        nodes["shard"] = np.full(len(nodes["slot"]), TaskContext.get().partitionId())
        out = pa.table({name: pa.array(nodes[name], kind) for name, kind in kinds.items()})
        yield from out.to_batches(max_chunksize=50_000)

    names = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds = {name: names[kind] for name, kind in (c.split(" ") for c in SHARD_NODES.split(", "))}
    shards = lists.repartitionByRange(turns // shard_turns + 1, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(shards.mapInArrow(run, SHARD_NODES), "shard-nodes")
    spine = nodes.where("key is not null")
    merged = stored(_merged_spine(spine), "merged-spine")
    # Inner nodes right below a spine node take its id by their place in the shard, so a node with very many children is no hot key.
    above = spine.select("shard", F.col("slot").alias("parent_slot"), "key").join(merged.select("key", F.col("conv_id").alias("above")), "key").drop("key")
    inner = nodes.where("key is null").join(above, ["shard", "parent_slot"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    return merged.select(columns).unionByName(inner.select(columns)).withColumnRenamed("saved", "saved_tokens")
