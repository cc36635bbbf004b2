"""Feature definitions, shared by training and scoring to prevent training-serving skew."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input columns, in the order the model expects. Blitz is the reference level for one-hot encoding.
BASIC_FEATURES = ("white_elo", "black_elo", "elo_diff", "base_time", "increment")
DERIVED_FEATURES = (
    "abs_elo_diff",
    "avg_elo",
    "white_is_higher",
    "elo_exp_white",
    "has_increment",
    "est_total_time",
    "increment_reliance",
)
HISTORY_FEATURES = (
    "white_smoothed_winrate",
    "black_smoothed_winrate",
    "white_recent_form",
    "black_recent_form",
    "white_is_first_game",
    "black_is_first_game",
)
CATEGORY_LEVELS = ("Bullet", "Classical", "Rapid", "Untimed")
ONE_HOT_FEATURES = tuple(f"game_category_{level.lower()}" for level in CATEGORY_LEVELS)

ALL_FEATURES = BASIC_FEATURES + DERIVED_FEATURES + HISTORY_FEATURES + ONE_HOT_FEATURES
FEATURE_SETS = {
    "minimal": BASIC_FEATURES + ONE_HOT_FEATURES,
    "engineered": BASIC_FEATURES + DERIVED_FEATURES + ONE_HOT_FEATURES,
    "full": ALL_FEATURES,
}

# Columns that are only known once a game has been played.
LEAKAGE_COLUMNS = ("total_moves", "opening", "eco")

# Rating difference that corresponds to 10:1 odds.
ELO_SCALE = 400
# Assumed number of moves when estimating the total increment time.
TYPICAL_MOVES = 40


def check_no_leakage(features: Sequence[str]) -> None:
    """Raise ValueError if any of the features would cause target leakage."""
    leaky_features = [name for name in features if name.lower() in LEAKAGE_COLUMNS]
    if leaky_features:
        raise ValueError(
            f"not known before the first move, so not usable as features: {leaky_features}"
        )


def elo_diff(white_elo: Column, black_elo: Column) -> Column:
    """Return White's rating minus Black's, or null if either rating is null."""
    return F.try_subtract(white_elo, black_elo)


def expected_score(rating_diff: Column) -> Column:
    """Return the Elo expected score for a side with the given rating advantage."""
    return 1 / (1 + F.pow(F.lit(10.0), rating_diff / -ELO_SCALE))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def derived_features() -> dict[str, Column]:
    """Build the `DERIVED_FEATURES` expressions from the `BASIC_FEATURES` columns."""
    white_elo, black_elo, rating_diff, base_seconds, increment_seconds = map(
        F.col, BASIC_FEATURES
    )
    total_increment = increment_seconds * float(TYPICAL_MOVES)
    return {
        "abs_elo_diff": F.abs(rating_diff),
        "avg_elo": (white_elo.cast("double") + black_elo) / 2,
        "white_is_higher": flag(white_elo > black_elo),
        "elo_exp_white": expected_score(rating_diff),
        "has_increment": flag(increment_seconds > 0),
        "est_total_time": base_seconds + total_increment,
        "increment_reliance": F.try_divide(total_increment, base_seconds + 1.0),
    }


def one_hot_encode(column: str, levels: Sequence[str]) -> dict[str, Column]:
    """Build a 0/1 indicator column named `<column>_<level>` for each level."""
    return {
        f"{column}_{level.lower()}": flag(F.col(column) == level) for level in levels
    }
