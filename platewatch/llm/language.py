"""Language identification by words first, then by ever shorter character n-grams.

A known word scores by its log frequency in each language.  An unseen word
falls back to its longest n-grams that any language knows.  The text's language
has the highest mean score over all words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, labelled_sample, map_texts, table

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


class LanguageModel:
    """Log frequencies of words and n-grams per language, fitted on ``(text, language)`` pairs.

    Each language keeps its ``words`` most frequent words and, for every length
    from ``longest`` to 1, its ``grams`` most frequent n-grams.
    """

    def __init__(self, pairs: list[tuple[str, str]], words: int = 20_000, grams: int = 10_000, longest: int = 5):
        counts: dict[str, Counter] = defaultdict(Counter)
        for text, language in pairs:
            counts[language].update(WORD.findall(text.lower()))
        self.languages = sorted(counts)
        self.longest = longest
        self.words = self._table({k: counts[k] for k in self.languages}, words)
        self.grams = []
        for n in range(longest, 0, -1):
            of_length: dict[str, Counter] = {k: Counter() for k in self.languages}
            for language in self.languages:
                for word, times in counts[language].items():
                    for gram in cut(word, n):
                        of_length[language][gram] += times
            self.grams.append((n, self._table(of_length, grams)))

    def _table(self, counts: dict[str, Counter], most: int) -> dict[str, tuple[float, ...]]:
        """Log frequencies in language order; a language without the entry gets half an occurrence."""
        totals = [sum(counts[k].values()) + 1 for k in self.languages]
        known = {entry for k in self.languages for entry, _ in counts[k].most_common(most)}
        return {entry: tuple(math.log((counts[k][entry] or 0.5) / total)
                             for k, total in zip(self.languages, totals, strict=True)) for entry in known}

    def back_off(self, word: str) -> tuple[float, ...]:
        """Mean scores of the word's longest known n-grams; zeros if not even one letter is known."""
        for n, table_ in self.grams:
            found = [table_[g] for g in cut(word, n) if g in table_]
            if found:
                return tuple(sum(x) / len(found) for x in zip(*found, strict=True))
        return (0.0,) * len(self.languages)

    def predictor(self, cache: int = 300_000):
        """A function from texts to languages and probabilities; remembers up to ``cache`` unseen words."""
        seen = dict(self.words)

        def predict(texts: list[str | None]) -> list[list]:
            names, scores = [], []
            for text in texts:
                words = WORD.findall(text.lower()) if text else []
                if not words or not self.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                if len(seen) > len(self.words) + cache:
                    seen.clear()
                    seen.update(self.words)
                total = np.zeros(len(self.languages))
                for start in range(0, len(words), 50_000):
                    part = words[start:start + 50_000]
                    for word in set(part).difference(seen):
                        seen[word] = self.back_off(word)
                    total += np.array([seen[w] for w in part]).sum(axis=0)
                if not total.any():
                    names.append(self.languages[0])
                    scores.append(0.0)
                    continue
                odds = np.exp(np.minimum(total - total.max(), 0))
                best = int(total.argmax())
                names.append(self.languages[best])
                scores.append(float(odds[best] / odds.sum()))
            return [names, scores]
        return predict


def cut(word: str, n: int) -> list[str]:
    """The n-grams of a word with its ends marked by a space; none if it is shorter."""
    marked = f" {word} " if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def fit(documents: DataFrame, rows: int = 4_000, max_chars: int = 20_000, id_col: str = "doc_id",
        text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Learn from at most ``rows`` documents that name their language and aren't held out.

    Of a longer text a passage of ``max_chars`` characters counts.
    """
    labels = documents.select(id_col, F.col(language_col).alias("label"))
    return LanguageModel(labelled_sample(documents, labels, rows, max_chars, id_col, text_col))


def identify(documents: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` beside ``lang_pred`` and ``score`` (the probability of that language).

    A null text and one without letters give ``und`` and 0, and so does every
    text if the model learned no language.  A text of which the model knows no
    word or n-gram gives a learned language with score 0.  Equal scores go to
    the first language by name.  An empty table gives an empty result.
    """
    return map_texts(documents, text_col, keep, "lang_pred string, score double", model.predictor)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    documents = table(spark, folder, "documents")
    found = identify(documents, fit(documents), ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
