"""The prefix tree against a plain one built in Python; all conversations are made up."""

import hashlib
import random

import pytest

from orderlake.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, path string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in under if not any(m[:-1] == n for m in under if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                    sum(bool(m) and m[:-1] == node for m in members), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("max_container", [1, 3, 4096])
def test_tree_equals_a_plain_one(spark, max_container):
    rng = random.Random(5)
    said = [("user", "hi"), ("user", "é"), ("bot", ""), ("", "user"), ("bot", "ok " * 20)]
    conversations = {c: rng.choices(said, weights=(9, 2, 1, 1, 1), k=rng.choice([0, 1, 2, 3, 7])) for c in range(90)}
    conversations |= {c * 5000: said[:3] for c in range(1, 40)}  # many equal ones with distant ids
    rows = [(c, t, role or None, text or None, 1, "x")
            for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost", 1, "x")], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie(turns, ids, max_container)
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(conversations)


def test_a_null_turn_comes_first_and_repeated_rows_are_turns(spark):
    rows = [(1, 0, "a", "x"), (1, None, "a", "y"), (2, 5, "a", "y"), (2, 6, "a", "x"), (2, 6, "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    expected = plain_tree({1: [("a", "y"), ("a", "x")], 2: [("a", "y"), ("a", "x"), ("a", "x")]})
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == expected


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).isEmpty()
