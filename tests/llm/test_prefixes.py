"""The tree of conversation beginnings against sets of prefixes in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from tidemark.llm import prefixes

TURNS = "conv_id BIGINT, turn INT, role STRING, text STRING, note STRING"


def brute_force(turns: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv, said in turns.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(path))
        rows.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(p not in parents for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1_000_000, 60, 7])
def test_nodes_equal_brute_force(spark, shard_turns):
    rnd = random.Random(3)
    # Made-up conversations over few texts, so that they share much; a third are copies of one.
    turns = {c: [(rnd.choice(["user", "assistant"]), rnd.choice(["a", "é", ""])) for _ in range(rnd.randint(0, 5))] for c in range(60)}
    turns |= {c: [("user", "hi"), ("assistant", "é"), ("user", "bye")] for c in range(100, 130)} | {500: [("user", "hi")] * 40}
    rows = [(c, d, r, t or None, "x") for c, said in turns.items() for d, (r, t) in enumerate(said)]
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in turns] + [(None,)], "conv_id BIGINT")
    got = prefixes.prefix_tree(spark.createDataFrame(rows + [(None, 1, "user", "nobody", "x")], TURNS), ids, shard_turns)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(turns)


def test_turns_are_in_order_with_null_first(spark):
    rows = [(1, 2, "u", "b", ""), (1, None, "u", "a", ""), (2, 1, "u", "a", ""), (2, 1, "u", "a", "")]
    got = {(r.depth, r.conv_id): r.n_convs for r in prefixes.prefix_tree(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(0, 1): 2, (1, 1): 2, (2, 1): 1, (2, 2): 1}


def test_no_conversation_gives_no_node(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_closes_are_found(spark):
    rnd = random.Random(1)
    for n in (1, 2, 70, 5000):
        opens, depth = [], 0
        while len(opens) + depth < 2 * n:
            up = depth == 0 or rnd.random() < 0.6
            opens.append(up)
            depth += 1 if up else -1
        opens += [False] * depth
        stack, close = [], {}
        for i, up in enumerate(opens):
            if up:
                stack.append(i)
            else:
                close[stack.pop()] = i
        tree = prefixes.Parentheses(np.array(opens))
        assert tree.find_close(tree.open_at).tolist() == [close[i] for i in tree.open_at.tolist()]
