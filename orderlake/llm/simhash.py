"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has eight bytes, so two that differ in at most d bits share at least 8 - d bytes
in place. The inverted index lists fingerprints under sets of three positional bytes, chosen
so that every such pair meets in at least one list; single bytes would each list a 256th of
all fingerprints. Within a list, shared positional bytes are tallied per pair, pairs below the
guaranteed count are dropped and the rest verified by their differing bits.

Equal fingerprints are one entry. A long list is dealt in blocks over several tasks, and gives
the links that hold its groups together instead of all pairs, which loses no group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import component_roots
from orderlake.operators.materialize import materialize
from orderlake.operators.sizing import broadcast_if_small

SEED = 42
SHINGLES_AT_ONCE = 1 << 18
KEY_BYTES = 3
BLOCK_ENTRIES = 8_192    # more entries of one list are dealt over several tasks
PAIRWISE_ENTRIES = 16    # up to so many entries, a list's links are written pair by pair


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over word shingles, repeats included: a bit is set if most hashes have it."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # ASCII letters and spaces only
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    votes = np.zeros(64, "i8")
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[some].tolist(), ends[some].tolist())], "<u8")
        votes += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document; no words give zero."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.pop("text")], "u8")
            yield batch.assign(fingerprint=prints.view("i8"))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        compute, f"doc_id {id_type}, fingerprint bigint")


def covering_masks(max_bits: int) -> list[int]:
    """Masks of three bytes such that any 8 - max_bits bytes include all of one of them."""
    open_sets = {frozenset(c) for c in combinations(range(8), 8 - max_bits)}
    keys, chosen = [frozenset(c) for c in combinations(range(8), KEY_BYTES)], []
    while open_sets:
        best = max(keys, key=lambda k: sum(k <= s for s in open_sets))
        open_sets = {s for s in open_sets if not best <= s}
        chosen.append(sum(0xFF << 8 * b for b in best))
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Where fingerprints share enough positional bytes and differ in few enough bits."""
    differing = np.atleast_1d(a ^ b)
    close = (differing.view("u1").reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
    close[close] = np.bitwise_count(differing[close].view("u8")) <= max_bits
    return close


def _spanning_links(entries: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from one member of each group to its others; groups are chains of close entries."""
    while len(entries) > 1:
        first, rest, waiting = entries[0], entries[1:], [entries[0]]
        while waiting and len(rest):
            close = _close(rest, waiting.pop(), max_bits)
            found, rest = rest[close], rest[~close]
            if len(found):
                waiting.extend(found)
                yield np.full(len(found), first), found
        entries = rest


def _linker(max_bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def links(prints: np.ndarray, lists: np.ndarray) -> pd.DataFrame:
        """Links within complete lists; ``lists`` numbers them and is sorted."""
        pairs = []
        begin = np.flatnonzero(np.diff(lists, prepend=-1))
        size = np.diff(begin, append=len(lists))
        few = np.repeat(size <= PAIRWISE_ENTRIES, size)
        x, group = prints[few], lists[few]
        for apart in range(1, min(PAIRWISE_ENTRIES, len(x))):
            at = np.flatnonzero(group[apart:] == group[:-apart])
            if not len(at):
                break
            at = at[_close(x[at], x[at + apart], max_bits)]
            pairs.append((x[at], x[at + apart]))
        for b, n in zip(begin[size > PAIRWISE_ENTRIES], size[size > PAIRWISE_ENTRIES]):
            pairs += _spanning_links(prints[b:b + n], max_bits)
        a, b = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, "i8") for k in (0, 1))
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the last list may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            keys = [c for c in batch.columns if c != "fingerprint"]
            last = batch[keys].iloc[-1]
            if len(held[0]) and (held[0][keys].iloc[0] == last).all():
                continue
            rows = pd.concat(held, ignore_index=True)
            going_on = (rows[keys] == last).all(axis=1).to_numpy()
            whole, held = rows[~going_on], [rows[going_on]]
            yield links(whole["fingerprint"].to_numpy(), _numbered(whole[keys]))
        if held:
            rows = pd.concat(held, ignore_index=True)
            yield links(rows["fingerprint"].to_numpy(), _numbered(rows[[c for c in rows.columns if c != "fingerprint"]]))
    return link


def _numbered(keys: pd.DataFrame) -> np.ndarray:
    """Number the runs of equal rows."""
    values = keys.to_numpy()
    return np.cumsum(np.concatenate([[False], (values[1:] != values[:-1]).any(axis=1)])) if len(values) else np.zeros(0, "i8")


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints. Any two that close are connected, over others
    where they are many.
    """
    masks = F.array(*map(F.lit, covering_masks(max_bits)))
    listed = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bytes")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bytes")).alias("key"))
    long = materialize(listed.groupBy("mask", "key").count().where(F.col("count") > BLOCK_ENTRIES).select(
        "mask", "key", F.ceil(F.col("count") / BLOCK_ENTRIES).cast("int").alias("blocks")), "long-lists")
    # Every block of a long list meets every other one, and itself, in a list of their own.
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meetings = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other)))
    dealt = listed.join(broadcast_if_small(long), ["mask", "key"], "left").select(
        "fingerprint", "mask", "key", F.explode(meetings).alias("meeting"))
    together = dealt.repartition("mask", "key", "meeting").sortWithinPartitions("mask", "key", "meeting")
    return together.mapInPandas(_linker(max_bits), "a bigint, b bigint")


def _linked(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Per document: doc_id, fingerprint, component_id and root, a fingerprint that only its component has."""
    if not 0 <= max_bits <= 8 - KEY_BYTES:
        raise ValueError(f"max_bits must lie between 0 and {8 - KEY_BYTES}")
    printed = materialize(fingerprints(docs, shingle_words), "fingerprints")
    classes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = component_roots(close_links(classes.select("fingerprint"), max_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(ids, "root").select("fingerprint", "component_id", "root")
    return printed.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: doc_id, fingerprint and component_id, the smallest doc_id it is linked to,
    directly or over other documents, itself included.

    Null and blank texts have fingerprint zero and are linked like any other. Repeated rows each
    keep a row. A null doc_id is never a component_id unless its component has no other.
    """
    return _linked(docs, shingle_words, max_bits).drop("root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest doc_id of each component, in the columns it came with.

    Different texts under one doc_id are told apart by their fingerprints; of repeated rows one
    stays. Rows without doc_id cannot be told apart and stay.
    """
    found = _linked(docs, shingle_words, max_bits).where("doc_id is not null")
    ids = found.groupBy("doc_id").agg(F.min("component_id").alias("component"), F.count("*").alias("copies"))
    others = materialize(ids.where("component < doc_id or copies > 1"), "removed-ids")
    plain = docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    shared = others.where("copies > 1").select("doc_id")
    first = found.where("component_id = doc_id").join(shared, "doc_id", "left_semi").groupBy("doc_id", "root").agg(
        F.min("fingerprint").alias("_fingerprint")).drop("root")

    @F.pandas_udf("bigint")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", shingle_words) for t in texts], "u8").view("i8"))

    repeated = docs.join(shared, "doc_id", "left_semi").withColumn("_fingerprint", printed("text"))
    kept = repeated.join(first, ["doc_id", "_fingerprint"], "left_semi").dropDuplicates(["doc_id", "_fingerprint"])
    return plain.unionByName(kept.select(*docs.columns))
