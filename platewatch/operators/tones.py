"""Tone scoring: the local lexicon scorer, a throttled external scorer, and response handling."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import letter_tokens
from ..functions.tones import COMPLETE_TONES, TONE_NAMES, is_complete, tone_columns
from ..session import ship_package
from .lookups import fits_in_map, map_literal


def lexicon_weights(lexicon: DataFrame, slots: int = COMPLETE_TONES) -> DataFrame:
    """``(token, weights)`` with the summed weight of each tone slot, over distinct lexicon rows."""
    per_slot = (lexicon.select("token", "tone_idx", "weight").distinct()
                .groupBy("token", "tone_idx").agg(F.sum("weight").cast("int").alias("w")))
    return (per_slot.groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct("tone_idx", "w"))).alias("_m"))
            .select("token", F.transform(F.sequence(F.lit(0), F.lit(slots - 1)),
                                         lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0)))
                    .alias("weights")))


def _sum_arrays(acc: Column, w: Column) -> Column:
    return F.zip_with(acc, w, lambda a, b: a + b)


def lexicon_scores(reviews: DataFrame, lexicon: DataFrame, text: str = "text", key: str = "review_id",
                   slots: int = COMPLETE_TONES) -> DataFrame:
    """Add ``tones``: item i is min(1, w_i / n) over the n letter tokens of ``text``.

    A lexicon within the size limit becomes a map literal and scoring is one
    projection: only tokens found in the map are folded.  A larger lexicon is
    applied by exploding tokens and joining; ``key`` must then be unique per row.
    Texts without letters give ``[]``.
    """
    weights = lexicon_weights(lexicon, slots)
    zeros = F.array_repeat(F.lit(0), slots)
    tokens = F.col("_tokens")  # a column of its own, so that each text is cut into words once
    n = F.size(tokens)
    reviews = reviews.withColumn("_tokens", letter_tokens(text))
    if fits_in_map(weights):
        m = map_literal(weights, "token", "weights")
        hits = F.filter(tokens, lambda t: F.map_contains_key(m, t))
        w = F.aggregate(hits, zeros, lambda acc, t: _sum_arrays(acc, F.element_at(m, t)))
        scored = reviews.withColumn("_n", n).withColumn("_w", w)
    else:
        hits = (reviews.select(key, F.explode(tokens).alias("token"))
                .join(weights, "token")
                .groupBy(key).agg(F.array(*[F.sum(F.col("weights")[i]) for i in range(slots)]).alias("_ws")))
        scored = (reviews.join(hits, key, "left").withColumn("_n", n)
                  .withColumn("_w", F.coalesce(F.col("_ws").cast("array<int>"), zeros)).drop("_ws"))
    tones = F.when(F.col("_n") > 0,
                   F.transform("_w", lambda x: F.least(F.lit(1.0), x.cast("double") / F.col("_n")))
                   ).otherwise(F.array().cast("array<double>"))
    return scored.withColumn("tones", tones).drop("_n", "_w", "_tokens")


def response_order(scored_at: str = "scored_at", tones: str = "tones") -> Column:
    """Sort key of a scoring response, smallest first for the one to keep.

    Latest ``scored_at`` first, then a complete 13-item answer, then the
    smallest '|'-joined text of the items.
    """
    joined = F.coalesce(F.array_join(F.col(tones), "|", ""), F.lit(""))
    return F.struct((-F.unix_micros(F.col(scored_at))).alias("t"),
                    (~is_complete(tones)).alias("incomplete"), joined.alias("text"))


def latest_responses(responses: DataFrame, key: str = "review_id") -> DataFrame:
    """One kept response per review (see ``response_order``); a partial aggregation, no sort."""
    cols = responses.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (responses.groupBy(key).agg(F.min_by(packed, response_order()).alias("_r"))
            .select(*[F.col("_r")[c].alias(c) for c in cols]))


def parsed_scores(responses: DataFrame, keep: tuple[str, ...] = ("review_id", "batch")) -> DataFrame:
    """Complete (13-item) responses with the seven profile tones as doubles."""
    return responses.where(is_complete("tones")).select(*keep, *tone_columns("tones"))


def tone_profiles(scored: DataFrame, key: str, carry: tuple[str, ...],
                  tones: dict[str, str] | None = None) -> DataFrame:
    """Plain means of the tones per ``key`` (nulls ignored) and the count of scored reviews.

    ``carry`` columns are functionally determined by ``key`` and are grouped on
    with it; ``tones`` maps output names to input tone columns.
    """
    tones = tones or {"avg_anger": "anger", "avg_disgust": "disgust", "avg_fear": "fear", "avg_joy": "joy",
                      "avg_sadness": "sadness", "avg_agree": "agreeableness", "avg_emotion": "emotional_range"}
    return scored.groupBy(key, *carry).agg(*[F.avg(src).alias(out) for out, src in tones.items()],
                                           F.count(F.lit(1)).alias("reviews_scored"))


def tone_document(scores: list[float]) -> str:
    """A scorer answer in the hosted service's JSON shape for 13 scores in tone order."""
    groups = [TONE_NAMES[0:5], TONE_NAMES[5:8], TONE_NAMES[8:13]]
    cats, i = [], 0
    for names in groups:
        tones = []
        for name in names:
            tones.append({"tone_name": name, "score": float(scores[i])})
            i += 1
        cats.append({"tones": tones})
    return json.dumps({"document_tone": {"tone_categories": cats}})


class ToneServiceError(RuntimeError):
    """A call that the tone service refused or could not answer."""


ServiceError = (RuntimeError, ConnectionError, TimeoutError)


def enrich_text(df: DataFrame, id_col: str, text_col: str, scorer_factory: Callable[[], Callable[[str], str]],
                pause_s: float = 0.0) -> DataFrame:
    """Send each text to a caller-supplied scorer and keep ``(id, response, scored_at)``.

    ``scorer_factory`` is called once per partition (one client per task);
    the scorer maps a text to the service's JSON answer.  ``pause_s`` throttles
    calls per task.  Empty text or a call that fails with a ``RuntimeError`` (such
    as ``ToneServiceError``), a connection error or a timeout gives the answer '{}', which parses to an
    empty tone list and is removed by the completeness filter.  Any other error
    is a fault of the scorer and ends the job.
    Call ``persist`` or write the result once: every action re-runs the calls.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = scorer_factory()
        for batch in batches:
            out = []
            for text in batch[text_col]:
                answer = "{}"
                if isinstance(text, str) and text.strip():
                    try:
                        answer = scorer(text)
                    except ServiceError:
                        answer = "{}"
                    if pause_s:
                        time.sleep(pause_s)
                out.append(answer)
            yield pd.DataFrame({id_col: batch[id_col], "response": out,
                                "scored_at": pd.Timestamp.now(tz="UTC")})

    ship_package()
    schema = f"{id_col} string, response string, scored_at timestamp"
    return df.select(id_col, text_col).mapInPandas(run, schema)
