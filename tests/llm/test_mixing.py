"""Mixes of small made-up sources, and their flow against all possible ones."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm.mixing import STEPS, mix_sources, route, source_targets

DOCS = "doc_id bigint, sources array<string>, size bigint, taken int, source string"


def test_targets_stop_at_twice_the_size():
    found = source_targets({None: 1000, "b": 1000, "a": 10}, (5, 2, 1), 320, 2)
    assert found == {"a": 20, "b": 200, None: 100}
    assert source_targets({"a": 0}, (5,), 0, 2) == {"a": 0} and source_targets({}, (5,), 0, 2) == {}


def test_flow_is_the_largest_and_cheapest():
    def cost(words: int, size: int) -> float:  # each part of a use costs one more than the last
        step = size // STEPS
        return sum(min(max(words - k * step, 0), step) * k for k in range(2 * STEPS))

    rng = random.Random(3)
    patterns = [("a",), ("b",), ("a", "b"), ("b", "c")]
    for _ in range(25):
        sizes = {p: 4 * rng.randint(0, 2) for p in patterns}
        need = {s: rng.randint(0, 10) for s in "abc"}
        best = None
        for words in itertools.product(*[range(2 * sizes[p] + 1) for p in patterns]):
            # Words fit if every group of sources can take what only it can take.
            groups = [set(g) for k in range(1, 4) for g in itertools.combinations("abc", k)]
            if all(sum(w for w, p in zip(words, patterns) if set(p) <= g) <= sum(need[s] for s in g) for g in groups):
                rated = (-sum(words), sum(cost(w, sizes[p]) for w, p in zip(words, patterns)))
                best = rated if best is None else min(best, rated)
        taken = route(sizes, need, 2)
        assert (-sum(taken.values()), sum(cost(taken[p], sizes[p]) for p in patterns)) == best


def _docs(spark):
    rng = random.Random(6)
    rows = [(k, [f"s{k % 4}"] if k % 3 else ["hot"], rng.choice([0, 3, 40, 300]), 1, "x") for k in range(900)]
    rows += [(900, ["s1", "s2", "s1"], 500, 1, "x"), (901, None, 50, 1, "x"), (902, [], 50, 1, "x"),
             (903, [None], None, 1, "x"), (None, ["s3"], 9, 1, "x"), (5, ["s1"], 3, 1, "x"), (5, ["s1"], 3, 1, "x")]
    return spark.createDataFrame(rows, DOCS)


def test_sources_meet_their_targets_with_whole_documents(spark):
    docs = _docs(spark)
    mixed, sources = mix_sources(docs, (5, 2, 1), 1.5, 2)
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert all(r["size"] == 0 or r.taken % r["size"] == 0 for r in rows)
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for name in ("hot", "s0", "s3", None):  # those without shared documents
        taken = sum(r.taken for r in rows if r.sources == [name])
        assert abs(taken - sources[name][1]) <= (3 if name else 50)
    again, _ = mix_sources(docs.repartition(7, F.rand(1)), (5, 2, 1), 1.5, 2)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    other, _ = mix_sources(docs, (5, 2, 1), 1.5, 2, seed=1)
    assert sorted(map(str, other.collect())) != sorted(map(str, rows))


def test_an_empty_table_gives_an_empty_mix(spark):
    mixed, sources = mix_sources(spark.createDataFrame([], DOCS), (5, 2, 1))
    assert mixed.isEmpty() and not sources
