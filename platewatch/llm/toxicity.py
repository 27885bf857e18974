"""Toxicity by compression distance.

One zstandard dictionary is trained on toxic texts, cut down to what ordinary
texts don't say, and one on ordinary texts.  Both share a part trained on
ordinary text.  A window of text that compresses better with the toxic
dictionary speaks for toxicity.
"""

from __future__ import annotations

import math
import re
import struct
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, labelled_sample, map_texts, table

WORD = re.compile(r"[^\W\d_]+")
WINDOW = 64
NOISE = 2  # bytes that a window may save by chance
HEADER_END = struct.pack("<III", 1, 4, 8)  # ends a trained dictionary's header; its content follows
HEADER_ROOM = 400
SMOOTHING = 400  # bytes added to a text's length, so that one hit in a short text isn't everything


def trained(texts: list[str], size: int) -> bytes:
    """What a dictionary trained on the texts holds, the most useful last; the texts' own end if they are too few."""
    pieces = [b[i:i + 200] for b in (t.encode() for t in texts) for i in range(0, len(b), 200) if len(b) - i >= 8]
    try:
        found = zstandard.train_dictionary(size + HEADER_ROOM, pieces, k=32, d=6).as_bytes()
    except zstandard.ZstdError:
        return " ".join(texts).encode()[-size:]
    return found[found.index(HEADER_END) + len(HEADER_END):][-size:]


def parts(word: str, n: int = 6) -> set[str]:
    """The pieces of ``n`` characters of a word with its ends marked by spaces."""
    marked = f" {word} "
    return {marked[i:i + n] for i in range(max(1, len(marked) - n + 1))}


class Contrast:
    """In how many toxic and ordinary texts each word and each part of a word occurs."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        self.toxic, self.sizes = toxic, (len(toxic), len(ordinary))
        self.parts_of: dict[str, set[str]] = {}
        self.words, self.parts = (Counter(), Counter()), (Counter(), Counter())
        for side, texts in enumerate((toxic, ordinary)):
            for text in texts:
                words = set(WORD.findall(text))
                for word in words.difference(self.parts_of):
                    self.parts_of[word] = parts(word)
                self.words[side].update(words)
                self.parts[side].update(set().union(*map(self.parts_of.__getitem__, words)))

    def surely_toxic(self, part: str, least: float) -> bool:
        """Whether its share of toxic texts is higher by ``least`` standard errors, and four times as high."""
        (n, m), mine, theirs = self.sizes, self.parts[0][part], self.parts[1][part]
        share = (mine + theirs) / (n + m)
        error = math.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)
        return mine >= 3 and mine / n - theirs / m > least * error and mine / n > 4 * (theirs + 0.5) / m

    def toxic_passages(self, least: float) -> list[str]:
        """The toxic texts without the words that have no surely toxic part or are about as common in ordinary texts."""
        (n, m), (mine, theirs) = self.sizes, self.words
        sure = {part for part in self.parts[0] if self.surely_toxic(part, least)}
        kept = {w for w in mine if mine[w] / n > 4 * theirs[w] / m and not sure.isdisjoint(self.parts_of[w])}
        return [f" {' '.join(found)} " for t in self.toxic if (found := [w for w in WORD.findall(t) if w in kept])]


def learner(pairs: list[tuple[str, int]], common: int, own: int):
    """A function from the sureness asked of toxic parts to the toxic and the ordinary dictionary."""
    toxic, ordinary = ([t for t, y in pairs if y == label] for label in (1, 0))
    shared, contrast = trained(ordinary, common), Contrast(toxic, ordinary)

    def learn(least: float) -> list[bytes]:
        passages = contrast.toxic_passages(least)
        words = sum(len(w.encode()) + 1 for w in set(" ".join(passages).split()))
        telling = trained(passages, min(own, max(words, 256))) if passages else b""
        usual = trained(ordinary[::-1], max(len(telling), 256))
        return [shared + telling, shared + usual[len(usual) - len(telling):]]
    return learn


def best_cut(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The highest F1 that a threshold on the evidence reaches, and that threshold."""
    cuts = np.unique(evidence[evidence > 0])
    if not len(cuts):
        return 0.0, 1.0
    found = [2 * labels[evidence >= c].sum() / max(1, (evidence >= c).sum() + labels.sum()) for c in cuts]
    best = int(np.argmax(found))
    return float(found[best]), float((cuts[best] + (cuts[best - 1] if best else 0)) / 2)


def measure(dictionaries: list[bytes]):
    """A function that gives a text's evidence: the bytes its windows save beyond chance, by its length."""
    setting = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=5, search_log=4, hash_log=12, chain_log=12, window_log=14,
        write_checksum=False, write_content_size=False, write_dict_id=False)
    toxic, ordinary = (zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=setting).compress for d in dictionaries)

    def evidence(text: str) -> float:
        raw, saved = text.encode("utf-8", "replace"), 0
        for start in range(0, len(raw), WINDOW):
            window = raw[start:start + WINDOW]
            saved += max(0, len(ordinary(window)) - len(toxic(window)) - NOISE)
        return saved / (len(raw) + SMOOTHING)
    return evidence


class ToxicityModel:
    """Dictionaries learned from one half of the ``(text, label)`` pairs, the threshold from the other.

    How sure a toxic part must be, and where the threshold lies, are what gives
    the second half the best F1.  Without both labels in the pairs every text scores 0.
    """

    def __init__(self, pairs: list[tuple[str, int]], common: int = 4096, own: int = 1536,
                 sureness: tuple[float, ...] = (3.5, 5.0, 7.0, 10.0)):
        pairs = [(t.lower(), int(y)) for t, y in pairs]
        learned, rest = pairs[::2], pairs[1::2]
        self.dictionaries: list[bytes] = []
        self.threshold = self.slope = 0.0
        if len({y for _, y in learned}) < 2:
            return
        learn, labels, best = learner(learned, common, own), np.array([y for _, y in rest]), None
        for least in sureness:
            dictionaries = learn(least)
            found = np.array([*map(measure(dictionaries), (t for t, _ in rest))])
            fit, threshold = best_cut(found, labels)
            if best is None or fit > best[0]:
                best = fit, dictionaries, threshold, found
        _, self.dictionaries, self.threshold, found = best
        sides = np.where(labels == 1, -1, 1) * (found - self.threshold)
        self.slope = min((25.0 * 2 ** i for i in range(10)), key=lambda slope: np.logaddexp(0, slope * sides).sum())

    def scorer(self):
        """A function from texts to scores from 0 to 1."""
        if not self.dictionaries:
            return lambda texts: [[0.0] * len(texts)]
        evidence = measure(self.dictionaries)

        def score(texts: list[str | None]) -> list[list[float]]:
            x = np.array([evidence((t or "").lower()) for t in texts], dtype=float)
            return [(1 / (1 + np.exp(np.clip(-self.slope * (x - self.threshold), -700, 700)))).tolist()]
        return score


def fit(documents: DataFrame, labels: DataFrame, rows: int = 8_000, max_chars: int = 20_000,
        id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents; ``labels`` holds the id and ``label``."""
    return ToxicityModel(labelled_sample(documents, labels, rows, max_chars, id_col, text_col))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` beside ``score``, from 0 to 1, over every window of each text.  Null counts as empty."""
    return map_texts(documents, text_col, keep, "score double", model.scorer)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and whether it reaches 0.5."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(documents, fit(documents, labels), ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
