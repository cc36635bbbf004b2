"""Parse and sanitize the untyped fields of a pairing request. Bad values never fail a request."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.features import CATEGORY_LEVELS
from plyworks.functions.text import is_full_match, strip

# Supported request fields.
REQUEST_FIELDS = (
    "white_elo",
    "black_elo",
    "base_time",
    "increment",
    "game_category",
    "w_history",
    "w_form",
    "b_history",
    "b_form",
)

# Defaults and bounds for values that are missing, unparseable or out of range.
DEFAULT_RATING = 1500
LOWEST_RATING = 100
HIGHEST_RATING = 3500
NEUTRAL_RATE = 0.5
FALLBACK_CATEGORY = "Blitz (Fallback)"

_PADDING = r"\p{IsWhite_Space}*+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def parse_rating(text: Column) -> Column:
    """Parse the integer part of text like `1850?`, `1,850` or `1850.0`, unclipped; else null."""
    return F.regexp_replace(text, r"\.[0-9]*|[^0-9-]", "").try_cast("double")


def sanitize_rating(text: Column) -> Column:
    """Parse a rating and clip it to the valid range, using the default if parsing fails."""
    rating = F.coalesce(parse_rating(text), F.lit(DEFAULT_RATING))
    return _clip(rating, LOWEST_RATING, HIGHEST_RATING)


def read_number(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding whitespace; null if invalid."""
    return F.when(
        is_full_match(text, _PADDING + _DECIMAL + _PADDING),
        strip(text).try_cast("double"),
    )


def sanitize_time(seconds: Column) -> Column:
    """Return a `read_number` value if it is finite and non-negative, otherwise 0."""
    return F.when((seconds > 0) & (seconds < math.inf), seconds).otherwise(0.0)


def is_missing(text: Column) -> Column:
    """Check whether a history field is null or NaN, which some clients send for missing values."""
    return text.isNull() | is_full_match(text, rf"{_PADDING}(?i:nan){_PADDING}")


def read_rate(text: Column) -> Column:
    """Parse a history field, returning `NEUTRAL_RATE` if missing and null if unparseable."""
    return F.coalesce(read_number(text), F.when(is_missing(text), NEUTRAL_RATE))


def sanitize_rates(winrate: Column, form: Column) -> tuple[Column, Column]:
    """Clip a side's two `read_rate` values to [0, 1].

    If either is null or non-finite, both fall back to `NEUTRAL_RATE`.
    """
    is_valid = (F.abs(winrate) < math.inf) & (F.abs(form) < math.inf)
    return tuple(
        F.when(is_valid, _clip(rate, 0.0, 1.0)).otherwise(NEUTRAL_RATE)
        for rate in (winrate, form)
    )


def sanitize_category(text: Column) -> Column:
    """Match text to `CATEGORY_LEVELS` case-insensitively, defaulting to `FALLBACK_CATEGORY`."""
    matches = [
        F.when(is_full_match(text, f"{_PADDING}(?i:{level}){_PADDING}"), level)
        for level in CATEGORY_LEVELS
    ]
    return F.coalesce(*matches, F.lit(FALLBACK_CATEGORY))
