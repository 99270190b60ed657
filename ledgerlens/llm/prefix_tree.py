"""Trie of conversations that begin with the same turns.

A node stands for a sequence of first turns; its members are all conversations
that begin with it.  How much text the members repeat tells what a cache of
prefixes would save, and which conversations to keep together when splitting.

Conversations are dealt out in the order of their turns' digests, so those with a
common beginning are neighbours.  Within a partition, the number of turns that two
neighbours share is an edge between them.  Taken in descending depth, each edge
joins two components of a union-find, which makes a branching node; the nodes between
two branching ones follow from these.  Only the first and the last conversation of a partition can share
turns with another partition.  Their nodes are sent on with the sums of what hangs below them, and
merged by the digest of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir

DIGEST = 16
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, key binary, parent_key binary, size long, ends binary, part long")
NODE_SCHEMA = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("size", pa.int64()), ("ends", pa.binary()), ("part", pa.int64())])
#: Ids of one node that travel in one row at most.
IDS_PER_ROW = 1024


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation its turns' digests in order, as one binary value, and the bytes of each turn's text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return paths.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    least = min(len(a), len(b))
    if a[:least] == b[:least]:
        return least // DIGEST
    low, high = 0, least // DIGEST  # the first ``low`` are equal, the first ``high`` are not
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[: middle * DIGEST] == b[: middle * DIGEST] else (low, middle)
    return low


def branching_nodes(depths: list[int], shared: list[int]) -> tuple[list[int], list[int]]:
    """Depth and parent of all nodes where sequences end or part; node i is the end of sequence i.

    The sequences are distinct and sorted; ``shared[i]`` first turns are common to i and i + 1.  A root has the parent -1.
    Children stand before their parents, but for parents at which a sequence ends.
    """
    depths, parent = list(depths), [-1] * len(depths)
    leader, top = list(range(len(depths))), list(range(len(depths)))  # of the union-find, and each component's topmost node

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
        left, right = find(i), find(i + 1)
        node = top[left]
        if depths[node] > shared[i]:
            parent[node] = len(depths)
            node = len(depths)
            depths.append(shared[i])
            parent.append(-1)
        parent[top[right]] = node
        leader[right] = left
        top[left] = node
    return depths, parent


def partition_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a partition of sorted conversations.  Those that other partitions may have too carry their key and what they add to it."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ids, paths = table["conv_id"].to_numpy(), table["path"].to_pylist()
    starts = [0, *(i for i in range(1, len(paths)) if paths[i] != paths[i - 1])]
    paths = [paths[i] for i in starts]
    sizes = table["sizes"].take(pa.array(starts)).to_pylist()
    members = np.diff([*starts, len(ids)]).tolist()
    depth, parent = branching_nodes([len(path) // DIGEST for path in paths], [shared_turns(a, b) for a, b in zip(paths, paths[1:])])
    if depth[(root := parent.index(-1))]:  # the textless root, where all partitions meet
        parent[root] = len(depth)
        depth.append(0)
        parent.append(-1)

    extra = len(depth) - len(paths)
    n, smallest = members + [0] * extra, [int(ids[i]) for i in starts] + [2**63 - 1] * extra
    sequence = list(range(len(paths))) + [-1] * extra  # one that begins with the node
    shared_out = [i in (0, len(paths) - 1) for i in range(len(paths))] + [False] * extra
    children, leaves, saved = [0] * len(depth), [0] * len(depth), [0] * len(depth)
    order = sorted(range(len(depth)), key=depth.__getitem__, reverse=True)
    for node in order:
        above = parent[node]
        if above < 0:
            continue
        n[above] += n[node]
        smallest[above] = min(smallest[above], smallest[node])
        if sequence[above] < 0 or shared_out[node]:
            sequence[above] = sequence[node]
        shared_out[above] |= shared_out[node]
        if not shared_out[node]:
            turn_bytes = sizes[sequence[node]]
            saved[node] += (n[node] - 1) * turn_bytes[depth[node] - 1]
            leaves[node] = leaves[node] or 1
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node] + (n[node] - 1) * sum(turn_bytes[depth[above] : depth[node] - 1])

    rows: list[tuple] = []
    joined = lambda sequence, first, last: ",".join(map(str, ids[starts[sequence] + first : starts[sequence] + last].tolist())).encode()
    digests: dict[int, list[bytes]] = {}
    for node in order:
        above, own = parent[node], sequence[node]
        top = depth[above] if above >= 0 else -1
        if shared_out[node]:
            if own not in digests:
                digests[own] = prefix_keys(paths[own])
            keys = digests[own]
            for d in range(depth[node], top, -1):
                bottom = d == depth[node]
                sums = (children[node], leaves[node], saved[node]) if bottom else (0, 0, 0)
                rows.append((smallest[node], d, None, n[node], *sums, None, keys[d], keys[d - 1] if d else None, sizes[own][d - 1] if d else 0, None, None))
            if node < len(paths):
                for first in range(0, members[node], IDS_PER_ROW):
                    part = joined(node, first, min(first + IDS_PER_ROW, members[node]))
                    rows.append((None, depth[node], *[None] * 6, keys[depth[node]], None, None, part, int(ids[starts[node] + first])))
        else:
            ends = hashlib.sha256(joined(node, 0, members[node])).hexdigest() if node < len(paths) else NOTHING
            total = saved[node]
            for d in range(depth[node], top, -1):
                bottom = d == depth[node]
                if not bottom:
                    total += (n[node] - 1) * sizes[own][d - 1]
                outside = d == top + 1 and shared_out[above]  # the parent's smallest member may lie in another partition
                if outside and sequence[above] not in digests:
                    digests[sequence[above]] = prefix_keys(paths[sequence[above]])
                rows.append((
                    smallest[node], d, None if outside else smallest[above] if d == top + 1 else smallest[node], n[node], children[node] if bottom else 1, leaves[node], total,
                    ends if bottom else NOTHING, None, digests[sequence[above]][top] if outside else None, None, None, None))
        if len(rows) >= 20000:
            yield node_batch(rows)
            rows = []
    yield node_batch(rows)


def node_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(NODE_SCHEMA)
    return pa.record_batch([pa.array(values, field.type) for values, field in zip(columns, NODE_SCHEMA)], schema=NODE_SCHEMA)


def prefix_keys(path: bytes) -> list[bytes]:
    """Digest of each number of first turns, from none on."""
    running, keys = hashlib.sha256(), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(running.copy().digest()[:DIGEST])
        running.update(path[at : at + DIGEST])
    return keys


def roll_up(table: pa.Table) -> pa.Table:
    """Add to each merged node what the merged nodes below it hold.

    These are at most the beginnings of two conversations for each partition, whatever the number of conversations.
    """
    frame = table.to_pandas().sort_values("depth", ascending=False, kind="stable").reset_index(drop=True)
    place = {key: i for i, key in enumerate(frame["key"])}
    above = [place.get(key, -1) for key in frame["parent_key"]]
    columns = {name: frame[name].tolist() for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "size")}
    n_convs, children, leaves, saved = (columns[name] for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    for i, parent in enumerate(above):
        saved[i] += (n_convs[i] - 1) * columns["size"][i]
        leaves[i] = leaves[i] or 1
        if parent >= 0:
            children[parent] += 1
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    parents = [columns["conv_id"][parent] if parent >= 0 else None for parent in above]
    return pa.table({
        "key": pa.array(frame["key"], pa.binary()), "conv_id": columns["conv_id"], "depth": pa.array(frame["depth"], pa.int64()), "parent_conv_id": pa.array(parents, pa.int64()),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's parts, which arrive sorted; only a running hash is kept."""
    key, running = None, None
    row = lambda: pa.record_batch({"key": pa.array([key], pa.binary()), "ends_sha256": [running.hexdigest()]})
    for batch in batches:
        for own, part in zip(batch["key"], batch["ends"]):
            if own.as_py() != key:
                if running:
                    yield row()
                key, running = own.as_py(), hashlib.sha256(part.as_buffer())
            else:
                running.update(b",")
                running.update(part.as_buffer())
    if running:
        yield row()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is named by its smallest member (``conv_id``) and its ``depth``, the number of turns.
    ``parent_conv_id`` names its parent, ``n_convs``, ``n_children`` and ``n_leaves`` count members, children and childless nodes
    below it (itself if it has none), ``saved_tokens`` adds up over the node and all below it the bytes of the last
    turn's text times its members but one, and ``ends_sha256`` is the SHA-256 of the ids of the
    members that end here, ascending and joined by commas.

    Turns go by ``turn``, nulls first; of equal ones, repeated rows too, the order is fixed but arbitrary.  A null role or text counts as
    empty.  ``conversations`` (conv_id) may name conversations without turns, which end at the root.  Rows
    without conv_id belong to no conversation.  Without conversations there is no node.  Texts
    of any length are digested where they are read; a task holds 20 bytes for each turn of its conversations.
    """
    shared_dir(turns.sparkSession)
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = turn_paths(turns, conversations).repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = dealt.mapInArrow(partition_nodes, NODE).checkpoint()

    open_nodes = nodes.where("key is not null and ends is null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.first("size").alias("size"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    merged = open_nodes.groupBy().applyInArrow(roll_up, "key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    ends = nodes.where("ends is not null").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part").mapInArrow(hashed_ends, "key binary, ends_sha256 string")
    merged = merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))).checkpoint()

    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    closed = nodes.where("key is null").join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return closed.select(names).unionByName(merged.select(names))
