"""SentencePiece encoding and decoding of whole texts.

In these models no piece holds a space mark after another character, so no piece can cross
the start of a run of spaces. Texts of any length are cut there, each distinct part is encoded
once, and the parts' ids are joined; the result is what the library gives for the whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
MAX_REMEMBERED = 1_000_000
BEFORE_SPACES = re.compile(f"(?<=[^ {MARK}])(?=[ {MARK}])")
IRREGULAR = re.compile(f"  |{MARK}|\\0")
ROWS_AT_ONCE = 1_000


class PieceEncoder:
    """Encodes and decodes texts with one model, remembering the parts it has seen."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces) or self._model.encode("a  b ", out_type=str)[-1] != MARK:
            raise ValueError("this model's pieces may cross a space, or it drops spaces")
        alone = np.array([self._model.piece_to_id(MARK)], "<i4").tobytes()
        self._known: dict[str, bytes] = {" ": alone, MARK: alone}

    def encode_many(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        # The model puts one space mark before a text; here every part brings its own.
        cut = [(BEFORE_SPACES.split(" " + t) if IRREGULAR.search(t) or t[:1] == " "
                else (" " + t.replace(" ", "\0 ")).split("\0")) if t else [] for t in texts]
        new = list({p for parts in cut for p in parts if p not in self._known})
        ids = self._model.encode([p[1:] for p in new], num_threads=1)
        found = {p: np.array(i, "<i4").tobytes() for p, i in zip(new, ids)}
        if len(self._known) + len(found) <= MAX_REMEMBERED:
            self._known.update(found)
            found = self._known
        known = self._known
        return [np.frombuffer(b"".join([known.get(p) or found[p] for p in parts]), "<i4") for parts in cut]

    def decode_many(self, ids: list[np.ndarray]) -> list[str]:
        return self._model.decode([i.tolist() for i in ids]) if ids else []


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _send_model(docs: DataFrame, path: str):
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _encode(model) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = encoder(model.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[at:at + ROWS_AT_ONCE]
                texts = list(rows["text"])
                ids = pieces.encode_many(texts)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].array, "piece_ids": ids,
                    "n_pieces": [len(i) for i in ids], "pieces_crc32": [zlib.crc32(i.tobytes()) for i in ids],
                    "restored": [a == b for a, b in zip(texts, pieces.decode_many(ids))]})
    return encode


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Per document: doc_id, piece_ids, n_pieces, pieces_crc32 (of the ids as little-endian
    32-bit integers) and restored (decoding the ids gives the text again).

    ``model`` is the path of a SentencePiece model. A null text counts as empty and has no
    pieces; repeated rows each keep a row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        _encode(_send_model(docs, model)),
        f"doc_id {id_type}, piece_ids array<int>, n_pieces bigint, pieces_crc32 bigint, restored boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of rows with piece_ids; null ids give an empty text."""
    sent = _send_model(encoded, model)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "text": encoder(sent.value).decode_many(list(batch["piece_ids"]))})

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.coalesce("piece_ids", F.array().cast("array<int>")).alias("piece_ids")).mapInPandas(
        decode, f"doc_id {id_type}, text string")
