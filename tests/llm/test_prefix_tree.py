"""The trie of conversations against one built from all prefixes; the chat turns are made up for the test."""

import hashlib
import random

import pytest

from ledgerlens.llm.prefix_tree import branching_nodes, prefix_tree


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        inner = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize(("partitions", "alike"), [(2, 0), (7, 0), (5, 60)])
def test_tree_equals_brute_force(spark, partitions, alike):
    draw = random.Random(partitions)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["a", "é!", ""])) for _ in range(draw.choice([0, 1, 2, 3, 6]))] for c in range(100)}
    conversations |= {c: [("user", "the same"), ("assistant", "again")] for c in range(200, 200 + alike)}
    conversations |= {500: [("user", str(n)) for n in range(300)], 501: [("user", str(n)) for n in range(280)]}
    rows = [(c, n, role or None, text or None, c) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "belongs to none", 0)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    want = brute_force(conversations)
    assert not sorted({tuple(r) for r in found} ^ want, key=str)[:6]


def test_odd_turns(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_tree(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, 2, "user", "second"), (1, None, None, None), (1, 2, "user", "second"), (2, None, "", ""), (2, 5, "user", "second")]
    found = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in prefix_tree(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, 0): (2, 6), (1, 1): (2, 6), (1, 2): (2, 6), (1, 3): (1, 0)}


def test_edges_of_equal_depth_make_one_node():
    depths, parent = branching_nodes([3, 3, 3, 1], [2, 2, 0])
    assert depths == [3, 3, 3, 1, 2, 0] and parent == [4, 4, 4, 5, 5, -1]
