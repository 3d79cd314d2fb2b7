"""Line-first quality rules for documents, in DataFrame functions only.

Every line is judged by itself: symbols, navigation bars and boilerplate fail. Symbols that do
a job do not count: the marks of headings, list items and quotes, prices, percentages, numbers and
an ampersand between words. The failing lines are removed, and a document that loses too much of
its text that way, or that fails the document rules (too few words, too much repetition), is
rejected.

Defined results: a null or blank text has no words and is rejected; repeated rows are
judged alike; an empty table gives an empty table. Columns of the input are returned
under their own names, and the measures are added in one struct column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = r"[^#*$%&|<>]+"
# Symbols with a meaning: line marks, emphasis, prices, numbers, percentages and "this & that".
USED_SYMBOL = (r"^\s*(?:#{1,6}|[*>]+)(?=\s)|(?<!\S)\*{1,2}(?=\w)|(?<=[\w.,:;!?)])\*{1,2}(?![\w*])"
               r"|[$#](?=\d)|(?<=\d)\s?%(?!%)|(?<=\s)&(?=\s)")

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
# Line rules.
MAX_SYMBOL_SHARE = 0.08        # of the characters of a line
FEW_SYMBOLS = 2                # symbols, or doubled exclamation marks, that any line may hold
MAX_SHOUT_SHARE = 0.02         # doubled exclamation marks to the characters of a line
MAX_BARS = 2                   # separators of a navigation bar or table row
BOILERPLATE_LENGTH = 200       # longer lines are prose, whatever they mention
BOILERPLATE = (
    r"(?i)\b(all rights reserved|privacy policy|terms of (use|service)|cookies?\b.*\b(accept|policy)"
    r"|enable javascript|subscribe to our|sign (in|up) (to|for)|licensed under|released under"
    r"|share (this|on)|click here)\b")
# Least share of a document's text that must survive line cleaning.
MIN_KEPT_SHARE = 0.5


def _line_passes(line: Column) -> Column:
    size = F.length(line)
    # Only lines with more than a few symbols pay for a closer look at what these are for.
    symbols = F.length(F.regexp_replace(line, NOT_SYMBOL, ""))
    stray = F.when(symbols > FEW_SYMBOLS, F.length(F.regexp_replace(
        F.regexp_replace(line, USED_SYMBOL, ""), NOT_SYMBOL, ""))).otherwise(0)
    bars = size - F.length(F.replace(line, F.lit("|"), F.lit("")))
    shouts = (size - F.length(F.replace(line, F.lit("!!"), F.lit("")))) / 2
    return ~(
        ((stray > FEW_SYMBOLS) & (stray > size * MAX_SYMBOL_SHARE))
        | (bars > MAX_BARS)
        | ((shouts > FEW_SYMBOLS) & (shouts > size * MAX_SHOUT_SHARE))
        | F.when(size <= BOILERPLATE_LENGTH, line.rlike(BOILERPLATE)).otherwise(F.lit(False))
    )


def _repeated_words(words: Column, hashes: Column) -> Column:
    """Words inside 3-word windows that occur at least twice.

    ``hashes`` holds one hash per window. Only texts with a repeated window pay for the
    sort that finds the windows' places.
    """
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(row: Column) -> Column:
        count = F.size(row)
        twice = F.filter(row, lambda x, k: (
            ((k > 0) & (F.get(row, k - 1)["h"] == x["h"]))
            | ((k < count - 1) & (F.get(row, k + 1)["h"] == x["h"]))))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, s: F.struct((s + 3).alias("end"),
                                    (acc["n"] + s + 3 - F.greatest(acc["end"], s)).alias("n")),
            lambda acc: acc["n"])

    # transform over a one-element array binds a value once, so it is not computed per use
    starts = F.transform(F.array(placed), repeated)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        F.get(F.transform(starts, covered), F.lit(0)))


def judge_documents(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the struct column ``into`` with the measures, the cleaned text and the verdict.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (bigint),
    clean_text (lines that pass and blank lines, in order), base_failed and kept (boolean).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # explode of a one-element array keeps each split from being computed again per use
    parts = docs.withColumn(into, F.explode(F.array(F.struct(
        F.array_remove(F.split(whole, SPACE), "").alias("words"),
        F.split(whole, "\n").alias("lines")))))
    words, lines = F.col(into)["words"], F.col(into)["lines"]
    hashes = F.when(F.size(words) > 2, F.transform(
        F.slice(words, F.lit(3), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))
    ).otherwise(F.array().cast("array<bigint>"))
    measured = parts.withColumn(into, F.explode(F.array(F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(whole, NOT_SYMBOL, "")).cast("bigint").alias("n_symbols"),
        F.length(whole).alias("n_chars"),
        lines.alias("lines"),
        hashes.alias("hashes")))))
    m = F.col(into)
    filled, different = (F.filter(x, lambda line: line.rlike(NOT_SPACE)) for x in (m["lines"], F.array_distinct(m["lines"])))
    found = measured.withColumn(into, F.explode(F.array(F.struct(
        m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        (F.size(filled) - F.size(different)).cast("bigint").alias("n_dup_lines"),
        _repeated_words(m["lines"], m["hashes"]).cast("bigint").alias("n_repeat_words"),
        F.array_join(F.filter(m["lines"], _line_passes), "\n").alias("clean_text"),
        m["n_chars"].alias("n_chars")))))
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > m["n_words"] * MAX_REPEAT_SHARE)
    enough = F.length(m["clean_text"]) >= m["n_chars"] * MIN_KEPT_SHARE
    return found.withColumn(into, F.struct(
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                  "n_repeat_words", "clean_text")],
        failed.alias("base_failed"), (~failed & enough).alias("kept")))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, with their failing lines removed, in the columns they came with."""
    into = "quality_of_" + "_".join(docs.columns)  # longer than every name in the table
    judged = judge_documents(docs, into=into).where(F.col(into)["kept"])
    changed = {"text": F.col(into)["clean_text"]}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(changed["text"]).cast(docs.schema["n_chars"].dataType)
    return judged.withColumns(changed).select(*docs.columns)
