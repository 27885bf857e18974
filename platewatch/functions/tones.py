"""Parsing of tone-scorer responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 13 tone names of a complete response, in response order.
TONE_NAMES = (
    "Anger", "Disgust", "Fear", "Joy", "Sadness", "Analytical", "Confident", "Tentative",
    "Openness", "Conscientiousness", "Extraversion", "Agreeableness", "Emotional Range",
)
COMPLETE_TONES = len(TONE_NAMES)

# Output column -> 1-based position of its item in a complete response.  Items 6 to 11 are unused.
PROFILE_TONES = {
    "anger": 1, "disgust": 2, "fear": 3, "joy": 4, "sadness": 5,
    "agreeableness": 12, "emotional_range": 13,
}


def is_complete(tones: Column | str, n: int = COMPLETE_TONES) -> Column:
    """True when the response has exactly ``n`` items (failed calls give ``[]``)."""
    tones = F.col(tones) if isinstance(tones, str) else tones
    return F.coalesce(F.size(tones) == n, F.lit(False))


def item_score(tones: Column | str, position: int) -> Column:
    """The number after the first ':' of the item at 1-based ``position``; null if unreadable."""
    tones = F.col(tones) if isinstance(tones, str) else tones
    item = F.try_element_at(tones, F.lit(position))
    after = F.regexp_extract(item, r"^[^:]*:(.*)$", 1)
    return F.when(F.instr(item, ":") > 0, after.try_cast("double"))


def tone_columns(tones: Column | str, names: dict[str, int] | None = None) -> list[Column]:
    """The seven profile tones of a response as double columns, taken by position."""
    names = names or PROFILE_TONES
    return [item_score(tones, pos).alias(name) for name, pos in names.items()]


def flatten_tone_response(response_json: Column | str) -> Column:
    """Flatten a scorer's JSON answer (categories -> tones) into ``Name:score`` items in order."""
    schema = ("struct<document_tone:struct<tone_categories:array<struct<"
              "tones:array<struct<tone_name:string,score:double>>>>>>")
    parsed = F.from_json(F.col(response_json) if isinstance(response_json, str) else response_json, schema)
    tones = F.flatten(parsed["document_tone"]["tone_categories"]["tones"])
    return F.coalesce(
        F.transform(tones, lambda t: F.concat(t["tone_name"], F.lit(":"), t["score"].cast("string"))),
        F.array().cast("array<string>"),
    )
