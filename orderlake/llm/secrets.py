"""Find secrets in texts, and weak candidates that only count next to their counterparts.

Three kinds are reported wherever they stand: assignments to password-like names, access key
identifiers and long hexadecimal strings. A long random-looking string, a user name or an
endpoint is harmless alone. Such parts are joined by distance: a weak secret is reported if an
identifier or an endpoint stands within the scope before or after it, and so are the identifiers and
endpoints near a secret. Overlapping parts do not complement each other, and a long string inside
an endpoint, as in the path of a document link, is part of that endpoint and no secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SCOPE_CHARS = 300
MASK = "[secret]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG_WORD = 24
MIN_VALUE = 6

WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}")
# Names may follow a prefix, as in DB_USER and dbUser.
IDENTIFIER = re.compile(r"""(?:(?<![A-Za-z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])))(?:user(?:_?name)?|login|account|client_id|access_key_id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.I | re.A)
ENDPOINT = re.compile(r"""\b(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""", re.I | re.A)

KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
BASE_KINDS = KINDS[:3]


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


class Places:
    """Where parts of some kinds stand, to find those near a span but not overlapping it."""

    def __init__(self, spans: Iterable[Span]) -> None:
        spans = list(spans)
        self._starts, self._ends = sorted(s.start for s in spans), sorted(s.end for s in spans)

    def near(self, span: Span) -> bool:
        """Whether a part ends in the scope before the span or starts in the scope after it."""
        before = bisect_left(self._ends, span.start - SCOPE_CHARS)
        after = bisect_left(self._starts, span.end)
        return (before < len(self._ends) and self._ends[before] <= span.start) or (
            after < len(self._starts) and self._starts[after] <= span.end + SCOPE_CHARS)


def _outside(parts: list[Span], holders: list[Span]) -> list[Span]:
    """The parts that do not start inside one of the holders; both are in text order."""
    starts = [h.start for h in holders]
    places = [bisect_right(starts, p.start) - 1 for p in parts]
    return [p for p, k in zip(parts, places) if k < 0 or holders[k].end <= p.start]


def find_spans(text: str) -> list[Span]:
    """All reported spans of a text, ordered by start, then kind."""
    base: list[Span] = []
    assigns = ":" in text or "=" in text
    if assigns:
        lowered = text.lower()
        if any(name in lowered for name in ASSIGN_NAMES):
            base += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        base += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    long_words = max(map(len, text.split()), default=0) >= LONG_WORD
    if long_words:
        base += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    identifiers = [Span(m.start(), 4, m.end()) for m in IDENTIFIER.finditer(text)] if assigns else []
    endpoints = [Span(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    if not (identifiers or endpoints or any(s.kind == 1 for s in base)):
        return sorted(base)
    weak = [Span(m.start(), 3, m.end()) for m in WEAK_SECRET.finditer(text)] if long_words else []
    complements = Places(s for s in [*identifiers, *endpoints, *base] if s.kind in (1, 4, 5))
    linked = [s for s in _outside(weak, endpoints) if complements.near(s)]
    hashes = _outside([s for s in base if s.kind == 2], endpoints)
    secrets = Places([*linked, *hashes, *(s for s in base if s.kind == 0)])
    return sorted([*base, *linked, *(s for s in identifiers + endpoints if secrets.near(s))])


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with every span, or union of overlapping spans, replaced by a mask."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], MASK]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [find_spans(t) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
            [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans] for spans in found]})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and spans, an array of (kind, start, end) in code points, by start.

    A null text counts as empty and has no spans; repeated rows each keep a row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        _scan, f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")


@F.pandas_udf(StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: t if t is None else mask_spans(t, find_spans(t)))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every reported span masked, in the columns they came with.

    A null text stays null.
    """
    masked = docs.withColumn("text", _masked("text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked
