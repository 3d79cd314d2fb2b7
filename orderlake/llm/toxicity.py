"""A convolutional text classifier for toxicity, trained in numpy.

A word is the sum of two hashed embeddings, its own and that of its first letters, so endings
unseen in training still count. Filters of several widths slide over the words, each keeps its
best match in the whole text (max pooling), and a logistic output weighs them. Thresholds are
calibrated per language, which is told from the text's own function words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.materialize import materialize
from orderlake.operators.sizing import broadcast_if_small

WORD = re.compile(r"[^\W_]+")
WORD_SLOTS, STEM_SLOTS, STEM_LETTERS = 1 << 15, 1 << 13, 4
EMBEDDING, FILTERS, WIDTHS = 16, 8, (1, 2, 3)
GAP = max(WIDTHS) - 1
MAX_REMEMBERED = 1_000_000
WORDS_AT_ONCE = 200_000
# Frequent function words by language, for choosing the calibrated threshold.
FUNCTION_WORDS = {"en": (" the ", " and ", " of "), "de": (" der ", " und ", " die "),
                  "fr": (" le ", " les ", " et "), "es": (" el ", " los ", " que ")}
# Bounds of the sample that the classifier is fitted on.
SAMPLE_PER_CLASS = 3_000
SAMPLE_MAX_CHARS = 100_000
# Thresholds come from counts per bin of raw scores; a language needs so many texts of each class.
BINS_PER_UNIT, MAX_BINNED, MIN_CALIBRATING = 64, 100, 10
EPOCHS, BATCH, RATE, SEED = 8, 50, 0.05, 7


class WordHasher:
    """Word and stem slots of texts; slot 0 is kept for gaps."""

    def __init__(self) -> None:
        self._known: dict[str, int] = {}

    def slots(self, text: str) -> np.ndarray:
        """One number per word: word slot times the number of stem slots, plus stem slot."""
        words, known = WORD.findall(text.lower()), self._known
        if len(known) > MAX_REMEMBERED:
            known.clear()
        for w in {w for w in words if w not in known}:
            known[w] = (1 + _hash(w) % (WORD_SLOTS - 1)) * STEM_SLOTS + 1 + _hash("^" + w[:STEM_LETTERS]) % (STEM_SLOTS - 1)
        return np.fromiter(map(known.__getitem__, words), "i4", len(words))


def _hash(word: str) -> int:
    value = 2166136261
    for byte in word.encode("utf-8", "surrogatepass"):
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return value >> 3


def language_of(text: str) -> str:
    """The language whose function words are most frequent; empty if there are none."""
    counts = {k: sum(map(text.count, words)) for k, words in FUNCTION_WORDS.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] else ""


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one row of slots with gaps between them, and where each begins."""
    gap = np.zeros(GAP, "i4")
    begins = np.cumsum([0] + [max(1, len(t)) + GAP for t in texts])
    return np.concatenate([p for t in texts for p in (t if len(t) else gap[:1], gap)] + [gap]), begins


@dataclass
class Classifier:
    words: np.ndarray
    stems: np.ndarray
    filters: list[np.ndarray]  # per width: (width, embedding, filters)
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls) -> "Classifier":
        rng = np.random.default_rng(SEED)
        normal = lambda *shape: rng.normal(0, 0.1, shape).astype("f4")
        words, stems = normal(WORD_SLOTS, EMBEDDING), normal(STEM_SLOTS, EMBEDDING)
        words[0] = stems[0] = 0
        return cls(words, stems, [normal(w, EMBEDDING, FILTERS) * 3 for w in WIDTHS],
                   np.zeros(len(WIDTHS) * FILTERS, "f4"), np.abs(normal(len(WIDTHS) * FILTERS)))

    def matches(self, slots: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Embeddings of a row of slots, and each filter's match at each place."""
        x = self.words[slots // STEM_SLOTS] + self.stems[slots % STEM_SLOTS]
        n = len(slots) - GAP
        return x, [sum(x[j:n + j] @ f[j] for j in range(len(f))) for f in self.filters]

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Raw scores; long texts are read in overlapping parts, as the best match is a maximum."""
        parts = [(k, t[at:at + WORDS_AT_ONCE + GAP]) for k, t in enumerate(texts)
                 for at in range(0, max(1, len(t)), WORDS_AT_ONCE)]
        pooled = np.full((len(texts), len(WIDTHS) * FILTERS), -np.inf, "f4")
        size, some = 0, []
        for k, part in [*parts, (-1, None)]:
            if some and (part is None or size + len(part) > WORDS_AT_ONCE):
                row, begins = _joined([p for _, p in some])
                best = np.hstack([np.maximum.reduceat(m, begins[:-1]) for m in self.matches(row)[1]])
                np.maximum.at(pooled, [i for i, _ in some], best)
                size, some = 0, []
            if part is not None:
                size += len(part)
                some.append((k, part))
        return np.maximum(pooled + self.bias, 0) @ self.output + self.offset

    def scores(self, texts: list[np.ndarray], languages: list[str]) -> np.ndarray:
        """Scores from 0 to 1, with each language's threshold at 0.5."""
        if not self.thresholds:
            return np.zeros(len(texts))
        shift = np.array([self.thresholds.get(k, self.thresholds[""]) for k in languages])
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) - shift, -30, 30)))


def _association(texts: list[np.ndarray], labels: np.ndarray, slots: int) -> np.ndarray:
    """Per slot, the smoothed log ratio of its shares among toxic and among clean texts."""
    counts = np.zeros((2, slots))
    for text, label in zip(texts, labels):
        counts[int(label), np.unique(text)] += 1
    totals = np.array([[(labels == 0).sum()], [(labels == 1).sum()]])
    shares = counts / totals + 3 / totals.min()
    return np.log(shares[1] / shares[0]).astype("f4")


def train(texts: list[np.ndarray], labels: np.ndarray) -> Classifier:
    """Fit by AdaGrad on the logistic loss; only the best matches carry gradients.

    The first dimension of the embeddings starts as each word's association with toxic texts:
    from a random start, the few telling words of a long text would hardly ever match best.
    """
    model, rng = Classifier.untrained(), np.random.default_rng(SEED)
    model.words[1:, 0] = _association([t // STEM_SLOTS for t in texts], labels, WORD_SLOTS)[1:]
    model.stems[1:, 0] = _association([t % STEM_SLOTS for t in texts], labels, STEM_SLOTS)[1:]
    tables = [model.words, model.stems, *model.filters, model.bias, model.output]
    seen = [np.full_like(t, 1e-2) for t in tables]

    def step(k: int, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        seen[k][rows] += gradient ** 2
        tables[k][rows] -= RATE * gradient / np.sqrt(seen[k][rows])

    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            row, begins = _joined([texts[i] for i in chosen])
            x, matched = model.matches(row)
            # Place of each text's best match, per filter of each width.
            places = np.stack([np.hstack([b + m[b:e - GAP].argmax(axis=0) for m in matched])
                               for b, e in zip(begins[:-1], begins[1:])])
            best = np.hstack([np.take_along_axis(m, places[:, k * FILTERS:(k + 1) * FILTERS], axis=0)
                              for k, m in enumerate(matched)]) + model.bias
            active = np.maximum(best, 0)
            error = (1 / (1 + np.exp(-(active @ model.output + model.offset))) - labels[chosen]) / len(chosen)
            back = (error[:, None] * model.output * (best > 0)).astype("f4")
            moved = np.zeros_like(x)
            for k, width in enumerate(WIDTHS):
                mine = slice(k * FILTERS, (k + 1) * FILTERS)
                windows = places[:, mine, None] + np.arange(width)
                weights = model.filters[k].transpose(2, 0, 1)
                np.add.at(moved, windows, back[:, mine, None, None] * weights)
                step(2 + k, np.einsum("bf,bfjd->jdf", back[:, mine], x[windows]))
            touched = np.flatnonzero(moved.any(axis=1) & (row > 0))
            for k, slots in enumerate((row[touched] // STEM_SLOTS, row[touched] % STEM_SLOTS)):
                rows, inverse = np.unique(slots, return_inverse=True)
                gradient = np.zeros((len(rows), EMBEDDING), "f4")
                np.add.at(gradient, inverse, moved[touched])
                step(k, gradient, rows)
            step(2 + len(WIDTHS), back.sum(axis=0))
            step(3 + len(WIDTHS), (error @ active).astype("f4"))
            model.offset -= RATE * float(error.sum())
    return model


def best_threshold(scored: pd.DataFrame, clean_weight: float) -> float:
    """The middle of the widest gap among the thresholds with the fewest weighted errors.

    ``scored`` counts toxic and clean texts per bin of raw scores.
    """
    bins = scored.groupby("bin")[["toxic", "clean"]].sum().sort_index()
    x = (bins.index.to_numpy("f8") + 0.5) / BINS_PER_UNIT
    missed = np.concatenate([[0], np.cumsum(bins["toxic"])])
    false = clean_weight * (bins["clean"].sum() - np.concatenate([[0], np.cumsum(bins["clean"])]))
    edges = np.concatenate([[x[0] - 2], x, [x[-1] + 2]])
    gaps = np.where(missed + false <= (missed + false).min() + 1e-9, np.diff(edges), -1)
    at = int(gaps.argmax())
    return float((edges[at] + edges[at + 1]) / 2)


def _count_scores(texts: DataFrame, model: Classifier) -> pd.DataFrame:
    """Toxic and clean texts per language and bin of raw scores."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            logits = np.clip(sent.value.logits([_hasher.slots(t) for t in batch["text"]]), -MAX_BINNED, MAX_BINNED)
            yield pd.DataFrame({"toxic": batch["toxic"], "language": batch["text"].map(language_of),
                                "bin": np.floor(logits * BINS_PER_UNIT).astype("i4")})

    return texts.select("toxic", "text").mapInPandas(place, "toxic int, language string, bin int").groupBy(
        "language", "bin").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()


def _fit(docs: DataFrame, known: DataFrame, apart: bool) -> Classifier | None:
    """Fit and calibrate on separate labelled rows, or on the same; None if either lacks a class."""
    fits = F.pmod(F.xxhash64("doc_id", F.lit("fits")), F.lit(5)) > 0 if apart else F.lit(True)
    classes = [known.where((F.col("toxic") == k) & fits).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    sample = materialize(classes[0].unionByName(classes[1]), "labelled-sample")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = F.length("text") <= SAMPLE_MAX_CHARS
    rows = (texts.where(short).join(F.broadcast(sample), "doc_id")
            .mapInPandas(_prepare, "doc_id bigint, toxic int, slots binary").toPandas()
            .sort_values(["doc_id", "toxic"], ignore_index=True))
    if rows["toxic"].nunique() < 2:
        return None
    model = train([np.frombuffer(s, "i4") for s in rows["slots"]], rows["toxic"].to_numpy("f4"))
    others = texts.join(broadcast_if_small(known), "doc_id")
    if apart:
        sampled = F.broadcast(sample.select("doc_id", F.lit(True).alias("sampled")).distinct())
        others = others.join(sampled, "doc_id", "left").where(F.col("sampled").isNull() | ~short)
    scored = _count_scores(others, model)
    toxic, clean = scored["toxic"].sum(), scored["clean"].sum()
    if not (toxic and clean):
        return None
    # Errors weigh as the classes' shares of all labels, of which fitting took uneven parts.
    share = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    weight = (share[0] / clean) / (share[1] / toxic)
    model.thresholds[""] = best_threshold(scored, weight)
    for name in FUNCTION_WORDS:
        mine = scored[scored["language"] == name]
        if min(mine["toxic"].sum(), mine["clean"].sum()) >= MIN_CALIBRATING:
            model.thresholds[name] = best_threshold(mine, weight)
    return model


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on a bounded sample, and calibrate on all other labelled rows.

    The sample has up to ``SAMPLE_PER_CLASS`` labelled rows of each class, in an order that a
    hash of doc_id gives, of texts up to ``SAMPLE_MAX_CHARS``. At least a fifth of the labels is
    left for calibrating, unless they are too few to part. A language with fewer than
    ``MIN_CALIBRATING`` rows of a class has the threshold of all languages. With no label of
    either class, all scores are zero.
    """
    known = materialize(labels.where("toxic in (0, 1) and doc_id is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).distinct(), "labels")
    return _fit(docs, known, apart=True) or _fit(docs, known, apart=False) or Classifier.untrained()


_hasher = WordHasher()


def _prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch.pop("text")
        yield batch.assign(slots=[_hasher.slots(t).tobytes() for t in texts])


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Per document: doc_id, score (0 to 1) and predicted (1 from a score of 0.5).

    A null text counts as empty and is scored like one; repeated rows each keep a row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text")
            yield batch.assign(score=sent.value.scores([_hasher.slots(t) for t in texts], list(texts.map(language_of))))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        score, f"doc_id {id_type}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
