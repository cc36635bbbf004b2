"""Column expressions for time controls, game categories and clock times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.text import is_full_match

# Exclusive upper bound on base time, in seconds, for each game category.
SPEED_THRESHOLDS_SECONDS = {"Bullet": 180, "Blitz": 600, "Rapid": 1800}
SLOWEST, UNTIMED = "Classical", "Untimed"

CLOCK_PATTERN = r"[0-9]+:[0-9]+:[0-9]+(?:\.[0-9]+)?"


def _parse_int_seconds(text: Column) -> Column:
    return F.when(is_full_match(text, r" *-?[0-9]+ *"), text.try_cast("int"))


def base_time(time_control: Column) -> Column:
    """Parse each side's starting time in seconds: 300 for `300+3`, null for `-` or `40/7200`."""
    return _parse_int_seconds(F.substring_index(time_control, "+", 1))


def increment(time_control: Column) -> Column:
    """Parse the per-move increment in seconds: 3 for `300+3`, null for `300`."""
    increment_text = F.substring_index(F.substring_index(time_control, "+", 2), "+", -1)
    return F.when(time_control.contains("+"), _parse_int_seconds(increment_text))


def game_category(base_seconds: Column) -> Column:
    """Return the game category for a base time. The increment is ignored."""
    category = F.when(base_seconds.isNull(), UNTIMED)
    for name, threshold in SPEED_THRESHOLDS_SECONDS.items():
        category = category.when(base_seconds < threshold, name)
    return category.otherwise(SLOWEST)


def clock_seconds(clock: Column) -> Column:
    """Convert an `H:M:S` clock time to seconds; return null for any other format."""
    hours = F.substring_index(clock, ":", 1).try_cast("double")
    minutes = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).try_cast(
        "double"
    )
    seconds = F.substring_index(clock, ":", -1).try_cast("double")
    return F.when(
        is_full_match(clock, CLOCK_PATTERN), 3600 * hours + 60 * minutes + seconds
    )
