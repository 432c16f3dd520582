"""Prefix nodes against a tree built from plain lists. All turns are made up for the test."""

import hashlib
import random
import re

import pytest

from glowcast.llm.prefix_trie import prefix_nodes

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_nodes(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        children = lambda p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)
        saved = sum((len(members[p]) - 1) * words(p) for p in below)
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(ids), len(path), parent, len(ids), children(path), sum(not children(p) for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def found_nodes(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c in conversations]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, depth string")
    return sorted((tuple(r[c] for c in COLUMNS) for r in prefix_nodes(turns).collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_tree(spark, seed):
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "hi", "a b", " c\td\n"]))
    conversations = {draw.randrange(10**9): [turn() for _ in range(draw.choice([0, 1, 2, 3, 8, 9]))] for _ in range(60)}
    long = [turn() for _ in range(26)]
    conversations |= {7: long, 3: [*long[:17], ("user", "other")], 11: long, 12: long[:16], 2: long[:8]}
    assert found_nodes(spark, conversations) == plain_nodes(conversations)


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, position int, role string, text string"
    assert prefix_nodes(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 1, "user", "a"), (5, 1, None, None), (6, 1, "", ""), (6, 1, "", "")]
    nodes = {(r.conv_id, r.depth): r.n_convs for r in prefix_nodes(spark.createDataFrame(rows, schema)).collect()}
    assert nodes == {(5, 0): 2, (5, 1): 2, (6, 2): 1}
