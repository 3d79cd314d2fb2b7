"""Find passages of benchmark items in documents: a prefix-filtered exact set join.

An item's windows are its runs of ten consecutive words (all of its words if it has
fewer). A document can hold a window only if it holds the window's rarest word, so that
one word is the window's necessary prefix: words are ordered by how often the whole corpus
uses them, only the rarest word of each window is joined to the documents' words, and the
position of the word fixes where the window would have to start. The candidate is then
compared with the document word by word. Windows with a word no document has are dropped.

The item side is broadcast in blocks of a fixed number of rows, each holding at most the 19
words around a prefix word, so its size is bounded however many items there are and however
long they are; document texts are never shuffled.

Defined results: a null or wordless text has no words and no hits; repeated rows each get
a result; wordless items match nothing; empty tables give no rows or no hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.materialize import materialize

WINDOW_WORDS = 10
# Rows of the item side broadcast at once.
BLOCK_ROWS = 50_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and non-ASCII characters, with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _window_prefixes(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """One row per item and prefix word: word, around (the words that its windows can hold), at (its
    place in them), and the starts in them and the length of the windows whose rarest word it is."""
    listed = items.select("item_id", words_of(F.col("text")).alias("item")).distinct()
    texts = listed.select("item_id", F.sha2(F.array_join("item", " "), 256).alias("item_text"), "item")
    placed = texts.select("item_id", "item_text", F.posexplode("item").alias("at", "word"))
    # Corpus frequency of the items' words; other words are dropped before the shuffle.
    wanted = materialize(placed.select("word").distinct(), "item-words")
    counts = reduce(DataFrame.unionByName, [
        docs.select(F.explode(words_of(F.col("text"))).alias("word"))
        .join(F.broadcast(block), "word").groupBy("word").count()
        for block in _blocks(wanted)])
    ranked = (placed.join(counts, "word", "left").groupBy("item_id", "item_text")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "at", F.coalesce("count", F.lit(0)).alias("count"), "word"))).alias("ranked")))
    length = F.least(F.size("ranked"), F.lit(window))
    rarest = F.transform(
        F.sequence(F.lit(0), F.size("ranked") - length),
        lambda s: F.struct(s.alias("start"), F.array_min(F.transform(
            F.slice("ranked", s + 1, length),
            lambda w: F.struct(w["count"], w["word"], w["at"]))).alias("least")))

    def placed_window(w: Column) -> Column:
        # No window with the word starts before ``first`` or ends behind the words sliced from there.
        first = F.greatest(w["least"]["at"] - length + 1, F.lit(0))
        around = F.transform(F.slice("ranked", first + 1, 2 * length - 1), lambda r: r["word"])
        return F.struct(w["least"]["word"].alias("word"), around.alias("around"), length.alias("length"),
                        (w["least"]["at"] - first).alias("at"), (w["start"] - first).alias("start"))

    windows = F.transform(F.filter(rarest, lambda w: w["least"]["count"] > 0), placed_window)
    return (ranked.select("item_id", F.explode(windows).alias("w")).select("item_id", "w.*")
            .groupBy("item_id", "word", "around", "length", "at")
            .agg(F.array_sort(F.collect_set("start")).alias("starts")))


def _blocks(table: DataFrame) -> list[DataFrame]:
    """Split a stored table by hash into blocks of about ``BLOCK_ROWS`` rows or fewer."""
    count = -(-table.count() // BLOCK_ROWS) or 1
    if count == 1:
        return [table]
    return [table.where(F.pmod(F.xxhash64(*table.columns), F.lit(count)) == k) for k in range(count)]


def _found(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per document: its word count, and the verified windows of one block of items.

    The word array stays beside the exploded words, so a candidate is verified where it is
    found. An empty word put before the others matches nothing and keeps one row per document.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        words_of(F.col("text")).alias("words"))
    exploded = words.select("*", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("pos", "word"))
    # Only rows that matched, and the first of each document, leave the join.
    matched = (exploded.join(F.broadcast(prefixes), "word", "left")
               .where((F.col("pos") == 0) | F.col("at").isNotNull()))
    length = F.col("length")
    start = F.col("pos") - 1 - F.col("at")
    exact = F.filter("starts", lambda s: (
        (start + s >= 0) & (start + s + length <= F.size("words"))
        & (F.slice("words", F.greatest(start + s, F.lit(0)) + 1, length) == F.slice("around", s + 1, length))))
    hits = F.transform(exact, lambda s: F.struct((start + s).alias("from"), (start + s + length).alias("to")))
    first = F.col("pos") == 0
    # A filter on the verified windows would be merged into the one above and would make every
    # word carry its document's word array; exploding a list of no or one element does not.
    verified = F.when(first, F.array(F.array().cast("array<struct<from:int,to:int>>"))).otherwise(
        F.filter(F.array(hits), lambda h: F.size(h) > 0))
    return matched.select("doc_id", "text_hash", F.size("words").cast("bigint").alias("n_words"),
                          "item_id", first.alias("first"), F.explode(verified).alias("hits"))


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted (from, to) spans."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, x: F.struct(F.greatest(acc["end"], x["to"]).alias("end"),
                                (acc["n"] + F.greatest(F.lit(0), x["to"] - F.greatest(acc["end"], x["from"])))
                                .alias("n")),
        lambda acc: acc["n"])


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_hit (words inside any occurrence of
    a window) and item_ids (items with an occurring window)."""
    prefixes = materialize(_window_prefixes(docs, items, window), "window-prefixes")
    blocks = _blocks(prefixes)
    found = reduce(DataFrame.unionByName, [_found(docs, block) for block in blocks])
    spans = F.array_sort(F.flatten(F.collect_list("hits")))
    per_text = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), spans.alias("spans"), F.collect_set("item_id").alias("item_ids"),
        (F.count_if("first") / len(blocks)).cast("int").alias("copies"))
    return per_text.select(
        "doc_id", "text_hash", "n_words", _covered(F.col("spans")).alias("n_hit"), "item_ids",
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold no window of any item, in the columns they came with."""
    hit = (find_contamination(docs, items, window).where("n_hit > 0")
           .select(F.col("doc_id").alias("_hit_id"), F.col("text_hash").alias("_hit_text")).distinct())
    same = docs["doc_id"].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(docs["text"]) == hit["_hit_text"])
    return docs.join(hit, same, "left_anti")
