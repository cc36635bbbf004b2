"""Game results, their target classes and their point values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# PGN results of a finished game. A result's index in the tuple is its target class.
WHITE_WIN, BLACK_WIN, DRAW = RESULTS = ("1-0", "0-1", "1/2-1/2")
UNFINISHED_RESULT = "*"
WHITE_CLASS, BLACK_CLASS, DRAW_CLASS = CLASSES = (0, 1, 2)

# Maps each side's column prefix to its stored color value.
COLORS = {"white": "White", "black": "Black"}


def is_finished(result_col: str = "result") -> Column:
    """Check whether the result exactly matches a win for either side or a draw."""
    return F.col(result_col).isin(*RESULTS)


def encode_target(result_col: str = "result") -> Column:
    """Encode a result as its class: 0 White win, 1 Black win, 2 draw, null otherwise."""
    result = F.col(result_col)
    return (
        F.when(result == WHITE_WIN, WHITE_CLASS)
        .when(result == BLACK_WIN, BLACK_CLASS)
        .when(result == DRAW, DRAW_CLASS)
    )


def points(side: str, target_col: str = "target") -> Column:
    """Return the points scored by `side`: 1 for a win, 0.5 for a draw and 0 for a loss."""
    outcome = F.col(target_col)
    win_class = WHITE_CLASS if side == "white" else BLACK_CLASS
    return (
        F.when(outcome == win_class, 1.0)
        .when(outcome == DRAW_CLASS, 0.5)
        .otherwise(0.0)
    )


def result_counts(result_col: str = "result") -> list[Column]:
    """Build the `games`, `white_wins`, `black_wins` and `draws` aggregate expressions."""
    result = F.col(result_col)
    return [
        F.count("*").alias("games"),
        F.count_if(result == WHITE_WIN).alias("white_wins"),
        F.count_if(result == BLACK_WIN).alias("black_wins"),
        F.count_if(result == DRAW).alias("draws"),
    ]


def white_score() -> Column:
    """Return White's mean score in finished games from `result_counts`; null if there are none."""
    wins = F.col("white_wins")
    losses = F.col("black_wins")
    draws = F.col("draws")
    return F.try_divide(wins + draws / 2, wins + losses + draws)
