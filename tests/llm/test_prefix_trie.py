"""The prefix trie of small conversations, made up for the test, against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from replaylab.llm import jobs

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """One tuple per node, in the order of the job's columns."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, said in sorted(conversations.items()):
        ends[tuple(said)].append(c)
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        own = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        found = [below(child) for child in children[node]]
        return sum(f[0] for f in found) or 1, own + sum(f[1] for f in found)

    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *below(n),
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


def as_rows(conversations):
    return [(c, d, *turn, "x") for c, said in conversations.items() for d, turn in enumerate(said)]


@pytest.mark.parametrize("longest", [3, 11])
def test_equals_a_trie_built_turn_by_turn(spark, longest):
    rng = random.Random(longest)
    said = [("user", "hello there"), ("user", "hello  there"), ("assistant", "a b c"), ("", "")]
    conversations = {c * 7: [rng.choice(said[:1] if rng.random() < 0.7 else said) for _ in range(rng.randint(0, longest))] for c in range(300)}
    rows = as_rows(conversations)
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    found = jobs.shared_openings(spark.createDataFrame(rows, TURNS), ids).collect()
    expected = plain_trie(conversations)
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected


def test_long_conversation_and_many_copies(spark):
    long = [("user", str(i % 3)) for i in range(150)]
    conversations = {c: [("user", "same"), ("assistant", "same")] for c in range(1000)} | {5000: long, 5001: long[:149]}
    found = jobs.shared_openings(spark.createDataFrame(as_rows(conversations), TURNS), None).collect()
    assert set(map(tuple, found)) == plain_trie(conversations)


def test_nulls_and_empty_table(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "b", None), (2, 0, "", "", None), (None, 0, "user", "lost", None),
            (3, 5, "user", "b", None), (3, None, "", None, None), (3, 5, "user", "b", None)]
    found = jobs.shared_openings(spark.createDataFrame(rows, TURNS), None).collect()
    assert set(map(tuple, found)) == plain_trie({1: [("", ""), ("user", "b")], 2: [("", "")], 3: [("", ""), ("user", "b"), ("user", "b")]})
    assert jobs.shared_openings(spark.createDataFrame([], TURNS), None).count() == 0
