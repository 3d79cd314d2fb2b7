"""Mix documents so that every source reaches its target, with as few repeats as possible.

Documents may belong to several sources at once. They are summed by membership pattern, and a
min-cost flow routes the patterns' words to the sources' targets: using a document again costs
more each time, so repeats are spread evenly and start only where first uses run out. Only these
sums reach the driver, one row per pattern and size band. The documents that get one use more
than the others of their pattern are then chosen by a seeded hash, on Spark.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict, deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.materialize import materialize

# A use of a pattern is priced in this many steps, so that patterns of one source share the load.
STEPS = 4
# Ranges of the seeded hash that are summed before documents are ordered inside them.
HASH_BINS = 1024
ROUNDS = 4


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], budget: float,
                   max_uses: int) -> dict[str | None, float]:
    """Each source's target. Sources take ``weights`` in turn, by name, an unnamed one last.

    A target stops at ``max_uses`` times the source's size; what is over is shared by the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    while True:
        rest = [s for s in names if s not in targets]
        share = (budget - sum(targets.values())) / sum(weight[s] for s in rest) if rest else 0
        above = [s for s in rest if share * weight[s] > max_uses * sizes[s]]
        if not above:
            return targets | {s: share * weight[s] for s in rest}
        targets.update({s: float(max_uses * sizes[s]) for s in above})


def _path(spare: dict, need: dict, routed: dict) -> list | None:
    """Steps (pattern, source) that bring spare words of a pattern to a source in need.

    Between them, words already routed to a source move to another source of their pattern.
    """
    came: dict = {}
    queue = deque(p for p, words in spare.items() if words)
    seen = set(queue)
    while queue:
        pattern = queue.popleft()
        for source in pattern:
            if source in came:
                continue
            came[source] = pattern
            if need[source]:
                steps = [(pattern, source)]
                while pattern in came:
                    freed = came[pattern]
                    steps.append((came[freed], freed))
                    pattern = came[freed]
                return steps[::-1]
            for other in routed[source]:
                if other not in seen:
                    seen.add(other)
                    came[other] = source
                    queue.append(other)
    return None


def route(sizes: dict[tuple, int], targets: dict[str | None, int], max_uses: int) -> Counter:
    """Words taken from each pattern (a tuple of sources) to meet the sources' targets.

    Step by step the patterns offer another part of their words at a higher price. Words once
    offered are never taken back, only sent to another source, so each step is a maximum flow,
    and together they are the cheapest one.
    """
    need, taken = dict(targets), Counter()
    routed: dict = defaultdict(Counter)
    for step in range(max_uses * STEPS):
        k = step % STEPS
        spare = {p: n * (k + 1) // STEPS - n * k // STEPS for p, n in sizes.items()}
        while (steps := _path(spare, need, routed)) is not None:
            first, last = steps[0][0], steps[-1][1]
            moved = [(steps[i][1], steps[i + 1][0]) for i in range(len(steps) - 1)]
            words = min([spare[first], need[last], *(routed[s][p] for s, p in moved)])
            for source, pattern in moved:
                routed[source][pattern] -= words
                if not routed[source][pattern]:
                    del routed[source][pattern]
            for pattern, source in steps:
                routed[source][pattern] += words
            spare[first] -= words
            need[last] -= words
            taken[first] += words
    return taken


def _placed(sized: DataFrame) -> DataFrame:
    """``start``: words before each document in the seeded order of its pattern and size band.

    Sums of hash ranges come first, so that even a pattern with most documents is ordered in
    many small parts.
    """
    part = ["pattern", "band", "bin"]
    before = Window.partitionBy("pattern", "band").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = sized.groupBy(*part).agg(F.sum("size").alias("words")).select(
        *part, F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*part).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return sized.join(bins, part).select(
        "doc_id", "pattern", "band", "size",
        (F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("start"))


def _chosen() -> Column:
    """Documents from the start of their band's order, to the end nearest to ``want``."""
    return F.col("start") + F.col("size") / 2 < F.col("want")


def _adjust(want: dict, got: dict, words: dict, goal: int) -> None:
    """Pass what whole documents missed of a pattern's goal to its band of the shortest documents
    that can make up for it."""
    missed = goal - sum(got.values())
    for band in sorted(words):
        room = words[band] - got[band] if missed > 0 else got[band]
        if room >= abs(missed):
            want[band] = got[band] + missed
            return


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, max_uses: int = 2,
                seed: int = 0) -> tuple[DataFrame, dict[str | None, tuple[int, float]]]:
    """How many words of each document a mix takes, and each source's size and target.

    ``docs`` has doc_id, sources (an array) and size (words). Sources weigh ``weights`` in turn,
    ordered by name, and share ``share`` times all words; no document is used more than
    ``max_uses`` times. The result has doc_id, size, sources and taken (words, repeats counted).

    A null, an empty array and a null inside an array stand for an unnamed source, the last one.
    A null size counts as 0. Documents without words take none. Repeated rows are documents of
    their own. An empty table gives an empty mix. The same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    sources = F.array_sort(F.array_distinct(F.when(F.size("sources") > 0, F.col("sources")).otherwise(
        F.array(F.lit(None).cast("string")))))
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    size = F.coalesce(F.col("size").cast("bigint"), F.lit(0))
    sized = materialize(docs.select(
        "doc_id", F.to_json(sources).alias("pattern"), size.alias("size"), F.length(F.bin(size)).alias("band"),
        place.alias("place"), F.pmod(place, F.lit(HASH_BINS)).alias("bin")), "sizes")

    words: dict = defaultdict(dict)  # one entry per pattern and size band
    for pattern, band, n in sized.groupBy("pattern", "band").agg(F.sum("size")).orderBy("pattern", "band").collect():
        words[pattern][band] = n
    members = {p: tuple(json.loads(p)) for p in words}
    totals = {members[p]: sum(bands.values()) for p, bands in words.items()}
    source_sizes: Counter = Counter()
    for pattern, n in totals.items():
        source_sizes.update({s: n for s in pattern})
    targets = source_targets(source_sizes, weights, share * sum(totals.values()), max_uses)
    taken = route(totals, {s: round(t) for s, t in targets.items()}, max_uses)

    uses, goal, want = {}, {}, {}
    for p, bands in words.items():
        total = totals[members[p]]
        uses[p], goal[p] = divmod(taken[members[p]], total) if total else (0, 0)
        want[p] = {b: n * goal[p] / total if total else 0 for b, n in bands.items()}

    def planned() -> DataFrame:
        rows = [(p, b, float(w), uses[p]) for p, bands in want.items() for b, w in bands.items()]
        # One row per pattern and size band, as collected above.
        plan = spark.createDataFrame(rows, "pattern string, band int, want double, uses bigint")
        return placed.join(F.broadcast(plan), ["pattern", "band"])

    placed = materialize(_placed(sized), "placed")
    for _ in range(ROUNDS):
        got = {p: dict.fromkeys(bands, 0) for p, bands in words.items()}
        for p, band, n in planned().where(_chosen()).groupBy("pattern", "band").agg(F.sum("size")).collect():
            got[p][band] = n
        for p in words:
            _adjust(want[p], got[p], words[p], goal[p])
    taken_words = F.col("size") * (F.col("uses") + _chosen().cast("bigint"))
    mixed = planned().select("doc_id", "size", F.from_json("pattern", "array<string>").alias("sources"),
                             taken_words.alias("taken"))
    return mixed, {s: (source_sizes[s], t) for s, t in targets.items()}
