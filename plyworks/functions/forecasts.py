"""Three-class forecasts: probabilities, predictions and losses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.outcomes import BLACK_CLASS, CLASSES, DRAW_CLASS, WHITE_CLASS

# Output columns, in class order.
PROBABILITY_COLUMNS = ("p_white", "p_black", "p_draw")
PERCENTAGE_COLUMNS = ("white_win_prob", "black_win_prob", "draw_prob")

# Probabilities are clipped to this lower bound to avoid log(0).
MIN_PROBABILITY = 1e-15


def softmax(margins: Sequence[Column]) -> list[Column]:
    """Convert three raw margins to class probabilities."""
    max_margin = F.greatest(*margins)
    white, black, draw = (F.exp(margin - max_margin) for margin in margins)
    total = white + black + draw
    return [white / total, black / total, draw / total]


def argmax_class(scores: Sequence[Column]) -> Column:
    """Return the class with the highest score, breaking ties by lowest class index."""
    white, black, draw = scores
    return (
        F.when((white >= black) & (white >= draw), WHITE_CLASS)
        .when(black >= draw, BLACK_CLASS)
        .otherwise(DRAW_CLASS)
    )


def forecast_columns(margins: Sequence[Column]) -> dict[str, Column]:
    """Build the `PROBABILITY_COLUMNS` and `prediction` expressions from three margins."""
    return {
        **dict(zip(PROBABILITY_COLUMNS, softmax(margins))),
        "prediction": argmax_class(margins),
    }


def row_log_loss(
    target: Column, probabilities: Sequence[Column | str] = PROBABILITY_COLUMNS
) -> Column:
    """Return the log loss for one game, or null if the target is null."""
    target_prob = F.get(F.array(*probabilities), target)
    return F.when(
        target.isNotNull(), -F.log(F.greatest(target_prob, F.lit(MIN_PROBABILITY)))
    )


def is_valid_forecast(target: Column, probabilities: Column) -> Column:
    """Check that a stored forecast has a valid target and three probabilities in [0, 1]."""
    is_valid = target.isin(*CLASSES) & (F.size(probabilities) == len(CLASSES))
    for class_index in CLASSES:
        is_valid &= F.get(probabilities, class_index).between(0, 1)
    return F.coalesce(is_valid, F.lit(False))


def predict_rating_baseline(tie_class: Column) -> Column:
    """Predict a win for the higher-rated player, as a baseline for the models."""
    white = F.col("white_elo")
    black = F.col("black_elo")
    return (
        F.when(white > black, WHITE_CLASS)
        .when(white < black, BLACK_CLASS)
        .otherwise(tie_class)
    )


def as_percent(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded half to even to two decimals."""
    return F.bround(100 * probability, 2)
