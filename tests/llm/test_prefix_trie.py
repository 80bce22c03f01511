"""The trie of conversation starts against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from fleetshift.llm import prefix_trie
from fleetshift.llm.prefix_trie import find_close

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every prefix with its members, and all counts taken from those."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_closing_parentheses_lie_where_a_stack_finds_them():
    rng = random.Random(5)
    for length in (1, 2, 40, 3000):
        bits, depth, stack, expected = [], 0, [], {}
        for left in range(2 * length, 0, -1):
            bits.append(depth == 0 or (depth < left and rng.random() < 0.55))
            depth += 1 if bits[-1] else -1
        for at, is_open in enumerate(bits):
            if is_open:
                stack.append(at)
            else:
                expected[stack.pop()] = at
        assert find_close(np.array(bits)).tolist() == [expected[i] for i in sorted(expected)]


def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch):
    """Conversations made up for the test, with few texts so that many starts are shared."""
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "né", "🙂 ok"]))
                         for _ in range(rng.choice([1, 2, 3, 6]))] for c in range(-20, 300)}
    conversations |= {c: [("user", "copied"), ("assistant", "reply")] for c in range(5000, 14000, 3)}
    conversations[20_000] = [("user", "long")] * 700
    rows = [(c, n, *t, "x") for c, turns in conversations.items() for n, t in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    alone = spark.createDataFrame([(-7,), (99_999,), (99_999,), (None,)], "conv_id long")
    conversations[99_999] = []
    short = {c: t for c, t in conversations.items() if len(t) < 700}
    found = prefix_trie.prefix_trie(turns, alone).select(COLUMNS).collect()
    deep = [r for r in found if r.conv_id == 20_000]
    assert len(deep) == 700 and {(r.n_convs, r.n_leaves, r.saved_tokens) for r in deep} == {(1, 1, 0)}
    expected = plain_trie(short)
    root = next(r for r in expected if r[1] == 0)
    changed = (root[0], 0, None, root[3] + 1, root[4] + 1, root[5] + 1, *root[6:])
    assert sorted((tuple(r) for r in found if r.conv_id != 20_000), key=repr) == sorted(
        [r for r in expected if r[1]] + [changed], key=repr)


def test_null_and_repeated_turns(spark):
    """A null turn comes first, null texts are empty, and a repeated row is another turn."""
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, None, None, None), (1, 0, "user", "b"),
                                   (2, 4, "", ""), (2, 5, "user", "b"), (None, 0, "user", "b")],
                                  "conv_id long, turn long, role string, text string")
    found = {(r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie.prefix_trie(turns).collect()}
    assert found == {(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 2, 1), (3, 1, 1, 0)}
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
