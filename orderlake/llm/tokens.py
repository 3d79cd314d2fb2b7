"""Token ids of whole texts with a byte-level BPE vocabulary of the ``tokenizers`` library.

Texts up to a chunk are encoded whole, by ``tiktoken``, which gives the same ids from the same
vocabulary in a fraction of the time. Longer ones are encoded in overlapping chunks by the
library itself, which also tells where words start. Its split pattern scans left to right
without looking back, so where two scans of a text both start a word, everything after that
point is the same in both, and the chunks can be spliced there.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

# Longer texts are encoded chunk by chunk, so memory does not follow a document's length.
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
# How byte-level vocabularies split texts into words.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in such vocabularies: visible ones for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def fast_encoding(parts: dict) -> Encoding:
    """The vocabulary for ``tiktoken``, which merges by id, so ids must follow the order of merges."""
    model, special = parts["model"], {t["content"]: t["id"] for t in parts["added_tokens"]}
    merged = [model["vocab"]["".join(m)] for m in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    of_character = byte_characters()
    ranks = {bytes(of_character[c] for c in t): k for t, k in model["vocab"].items() if t not in special}
    return Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit token ids."""

    def __init__(self, definition: str, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("only byte-level vocabularies without normalizer and prefix space are supported")
        self._tokenizer, self._fast = Tokenizer.from_str(definition), fast_encoding(parts)
        self._chunk, self._overlap = chunk_chars, overlap
        # What a word's end may depend on after it: a contraction, or a special string.
        self._lookahead = 3 + max([len(t["content"]) for t in parts["added_tokens"]], default=0)

    def blocks(self, text: str) -> Iterator[bytes]:
        """The text's ids, as one or more blocks."""
        if len(text) > self._chunk:
            return self.encode_long(text)
        return iter([self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()])

    def _view(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of text[start:end], and where words start: places in the text and in the ids."""
        seen = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array(seen.word_ids, "i8")
        first = np.flatnonzero(np.diff(words, prepend=-1))
        offsets = seen.offsets
        places = np.array([offsets[i][0] for i in first], "i8") + start
        return np.array(seen.ids, "<u4"), places, first

    def encode_long(self, text: str) -> Iterator[bytes]:
        """Encode overlapping chunks and splice them where both start a word.

        The first chunk starts where the text does. A word start that it shares with the next
        chunk, far enough from its own cut end, proves that the next chunk is right from there
        on. Where an overlap holds no such place, it is doubled and the chunk encoded again.
        """
        start, overlap = 0, self._overlap
        cut = self._chunk
        ids, places, first = self._view(text, start, cut + overlap)
        while cut + overlap < len(text):
            following = cut + self._chunk
            next_view = self._view(text, cut, following + self._overlap)
            shared = np.intersect1d(places[places > max(start, cut)], next_view[1])
            shared = shared[shared <= cut + overlap - self._lookahead]
            if not len(shared):
                overlap *= 2
                if cut + overlap >= following:  # the chunk has swallowed the next one
                    cut, overlap = cut + overlap, self._overlap
                ids, places, first = self._view(text, start, cut + overlap)
                continue
            at = shared[0]
            begin, end = (first[np.searchsorted(places, x)] for x in (start, at))
            yield ids[begin:end].tobytes()
            (ids, places, first), start, cut, overlap = next_view, at, following, self._overlap
        yield ids[first[np.searchsorted(places, start)] if len(ids) else 0:].tobytes()


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder per Python process and vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return TextEncoder(definition)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, which is sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _counter(definition) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = encoder(definition.value).blocks
        for batch in batches:
            counts = [sum(map(len, blocks(text))) // 4 for text in batch.pop("text")]
            yield batch.assign(n_tokens=np.array(counts, "i8"))
    return count


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (more than ``limit``).

    ``vocabulary`` is the path of a byte-level BPE file. A null text counts as empty, with no
    tokens; repeated rows each keep a row; other columns of the input are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return counted.mapInPandas(_counter(definition), f"doc_id {id_type}, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit)
