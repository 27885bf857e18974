"""Text quality by supervised subword embeddings.

Words and character n-grams share a table of hashed vectors, and so does the
fact that a word repeats the one before it.  The mean vector of
a document goes through a softmax layer.  Vectors and layer are learned together
by stochastic gradient descent in numpy.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, labelled_sample, map_texts, table


AGAIN = 0  # the slot that stands for a word that repeats the one before it


def subwords(words: list[str], slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Slots of the words themselves, of their pairs of characters and of their triples, each with its word's number.

    Ends of words count as characters, so every word has pairs and triples.
    """
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), int, len(words)) + 2)
    whole = np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in words], np.uint64)
    found, gram = [(1 + whole % np.uint64(slots - 1), np.arange(len(words)))], codes
    for n in (2, 3):
        gram = gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        inside = owner[:1 - n] == owner[n - 1:]
        found.append((1 + (gram[inside] ^ (gram[inside] >> np.uint64(29))) % np.uint64(slots - 1), owner[:1 - n][inside]))
    return [(at.astype(int), of) for at, of in found]


class QualityModel:
    """Learned from ``(text, label)`` pairs, label 0 or 1.  With one label or none, every score is that label or 0.5."""

    def __init__(self, pairs: list[tuple[str, int]], slots: int = 1 << 16, size: int = 8, steps: int = 2000,
                 rate: float = 0.5, batch: int = 16):
        rng = np.random.default_rng(0)
        self.vectors = rng.normal(0, 0.1, (slots, size)).astype(np.float32)
        self.layer = np.zeros((size + 1, 2), np.float32)
        labels = np.array([y for _, y in pairs], int)
        if len(set(labels.tolist())) < 2:
            self.layer[-1, 1] = 20.0 * (2 * labels[0] - 1) if len(labels) else 0.0
            return
        bags = []
        for text, _ in pairs:
            words = text.split()
            again = sum(map(str.__eq__, words, words[1:]))
            every = [np.full(again, AGAIN), *[at for at, _ in subwords(words, slots)]] if words else [np.empty(0, int)]
            found, times = np.unique(np.concatenate(every), return_counts=True)
            bags.append((found, (times / max(1, times.sum())).astype(np.float32)))
        balance = len(labels) / (2 * np.bincount(labels, minlength=2))
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(steps * batch // len(bags) + 1)])
        for turn in range(steps):
            chosen = order[turn * batch:(turn + 1) * batch]
            self._learn([bags[i] for i in chosen], labels[chosen], balance, rate * (1 - turn / steps))

    def _learn(self, bags: list, labels: np.ndarray, balance: np.ndarray, step: float) -> None:
        means = np.stack([np.append(share @ self.vectors[at], 1.0) for at, share in bags])
        odds = means @ self.layer
        odds = np.exp(odds - odds.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - np.eye(2)[labels]) * balance[labels][:, None] / len(bags)
        back = error @ self.layer[:-1].T
        self.layer -= (step * means.T @ error).astype(np.float32)
        for (at, share), gradient in zip(bags, back, strict=True):
            # A mean spreads its gradient over hundreds of vectors, hence the larger step.
            self.vectors[at] -= (20 * step * share[:, None] * gradient).astype(np.float32)

    def scorer(self, cache: int = 300_000):
        """A function from texts to the probability of label 1; remembers up to ``cache`` words."""
        slots, size = self.vectors.shape
        rows = np.zeros((cache, size + 1), np.float32)  # summed vectors of a word, and how many there are
        known: dict[str, int] = {}

        def score(texts: list[str | None]) -> list[list[float]]:
            totals = np.zeros((len(texts), size + 1))
            for i, text in enumerate(texts):
                words = text.split() if text else []
                for start in range(0, len(words), cache // 2):
                    part = words[start:start + cache // 2]
                    new = set(part).difference(known)
                    if len(known) + len(new) > cache:
                        known.clear()
                        rows[:] = 0
                        new = set(part)
                    if new:
                        first, new = len(known), list(new)
                        for at, of in subwords(new, slots):
                            starts = np.searchsorted(of, np.arange(len(new)))
                            rows[first:first + len(new), :-1] += np.add.reduceat(self.vectors[at], starts)
                            rows[first:first + len(new), -1] += np.diff(np.append(starts, len(of)))
                        known.update(zip(new, range(first, first + len(new)), strict=True))
                    ids = np.fromiter(map(known.__getitem__, part), int, len(part))
                    totals[i] += rows[ids].sum(0, dtype=float)
                    totals[i] += np.append(self.vectors[AGAIN], 1) * (ids[1:] == ids[:-1]).sum()
            means = np.column_stack([totals[:, :-1] / np.maximum(1, totals[:, -1:]), np.ones(len(texts))])
            odds = means @ self.layer
            return [(1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -500, 500)))).tolist()]
        return score


def fit(documents: DataFrame, labels: DataFrame, rows: int = 4_000, max_chars: int = 20_000,
        id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from at most ``rows`` labelled documents; ``labels`` holds the id and ``label``."""
    return QualityModel(labelled_sample(documents, labels, rows, max_chars, id_col, text_col))


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` beside ``score``, the probability of good quality.

    Null, empty and blank texts get the score of a mean of nothing, which the
    layer's constant alone decides.
    """
    return map_texts(documents, text_col, keep, "score double", model.scorer)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it reaches 0.3."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(documents, fit(documents, labels), ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
