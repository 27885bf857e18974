"""Declared schemas of the raw input tables.

Reading with a declared schema keeps ZIP codes as text, fixes integer widths and
lets the scan prune columns without an inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "establishments": (
        "PERMIT_NUMBER string, NAME string, LOCATION_NAME string, CATEGORY_NAME string, "
        "ADDRESS string, LATITUDE double, LONGITUDE double, CITY_NAME string, ZIP_CODE string, "
        "CURRENT_GRADE string, CURRENT_DEMERITS int, SEARCH_TEXT string"
    ),
    "inspections": (
        "SERIAL_NUMBER bigint, RESTAURANT_PERMIT string, DATE string, INSPECTION_TYPE string, "
        "INSPECTION_DEMERITS int, GRADE string, VIOLATIONS string, RECORD_UPDATED timestamp"
    ),
    "businesses": (
        "business_id string, name string, full_address string, city string, state string, "
        "stars double, latitude double, longitude double, review_count bigint, "
        "categories array<string>, is_open boolean"
    ),
    "reviews": (
        "review_id string, business_id string, user_id string, stars bigint, date string, "
        "text string, votes struct<funny:bigint,useful:bigint,cool:bigint>, type string"
    ),
    "tone_responses": "review_id string, batch string, scored_at timestamp, tones array<string>",
    "verified_pairs": "lv_id string, yelp_id string",
    "crowd_labels": "yelp_id string, risk int, worker_id string",
    "second_city_rates": "yid string, vio_per_year double, four_star int, five_star int",
    "risk_features": (
        "yelp_id string, yelp_score double, sum_anger double, sum_happy double, sum_conf double, "
        "sum_disgust double, no_vio double, risk_rating int"
    ),
    "abbreviations": "SHORT string, FULL string",
    "tone_lexicon": "token string, tone_idx int, weight int",
    "tone_replies": "reply_id bigint, review_id string, replied_at timestamp, tones array<string>",
    "cluster_centres": (
        "centre_id bigint, stars double, five_band double, four_band double, disgust double, agree double, "
        "emotion double, sadness double, anger double, joy double"
    ),
}

# Headerless report file: columns are taken by position.
REPORT_SCHEMA = "name string, yelp_star double, violations double, risk string"

# The tables that every schema check covers.
RAW_TABLES = tuple(name for name in SCHEMAS if name not in ("tone_replies", "cluster_centres"))


def schema_of(name: str) -> StructType:
    """The declared StructType of a raw input table."""
    return StructType.fromDDL(SCHEMAS[name])
