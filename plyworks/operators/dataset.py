"""The training set: cleaning, labelling, splitting by time and assembling features."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import features
from plyworks.functions.outcomes import CLASSES, encode_target, is_finished
from plyworks.operators.history import with_history
from plyworks.operators.ordering import OrderStatistics, with_position
from plyworks.operators.star import with_pregame_columns

TRAIN, HOLDOUT = "train", "holdout"
TRAIN_FRACTION = 0.85

_LEADING_COLUMNS = ("game_id", "split", "target")


def is_clean() -> Column:
    """Return whether a game is valid for training: it is finished and both players are rated."""
    return (
        F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull() & is_finished()
    )


def labelled_games(games: DataFrame) -> DataFrame:
    """Return the clean games with target and pre-game columns, dropping leakage columns."""
    clean_games = (
        games.filter(is_clean())
        .drop(*features.LEAKAGE_COLUMNS)
        .withColumn("target", encode_target())
    )
    return (
        clean_games
        if "game_category" in games.columns
        else with_pregame_columns(clean_games)
    )


def with_features(
    games: DataFrame,
    feature_names: Sequence[str],
    keep: Sequence[str],
    row_count: int | None = None,
    latest: Column | None = None,
) -> DataFrame:
    """Select the `keep` columns and the named features, cast to double, from labelled games.

    Only history features need a shuffle. If given, `latest` is a predicate that is true from some
    game_id onwards; earlier games contribute to history but are not returned.
    """
    features.check_no_leakage(feature_names)
    if set(feature_names) & set(features.HISTORY_FEATURES):
        games = with_history(games, row_count=row_count, latest=latest)
    elif latest is not None:
        games = games.filter(latest)
    derived_columns = features.derived_features()
    derived_columns |= features.one_hot_encode(
        "game_category", features.CATEGORY_LEVELS
    )
    cast_exprs = [f"double({name}) AS {name}" for name in feature_names]
    return games.withColumns(derived_columns).selectExpr(*keep, *cast_exprs)


def fit_levels(df: DataFrame, column: str, max_levels: int = 1000) -> list[str]:
    """Return the levels to one-hot encode: the sorted distinct values, dropping the first."""
    values = df.select(column).dropna().distinct().orderBy(column).head(max_levels + 1)
    if len(values) > max_levels:
        raise ValueError(
            f"{column} has more than {max_levels} values, too many for indicators"
        )
    return [value for (value,) in values[1:]]


def aligned_columns(available: Sequence[str], expected: Sequence[str]) -> list[Column]:
    """Return the `expected` columns as doubles, using 0 for any not in `available`."""
    return [
        (F.col(c) if c in available else F.lit(0)).cast("double").alias(c)
        for c in expected
    ]


def align_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select `keep`, then `columns` in order as doubles, filling missing columns with 0."""
    return df.select(*keep, *aligned_columns(df.columns, columns))


def class_weight_column(
    class_weights: dict[int, float], target_column: str = "target"
) -> Column:
    """Return the class weight for each row."""
    weights = F.array(
        *(F.lit(class_weights.get(class_no)).cast("double") for class_no in CLASSES)
    )
    return weights[F.col(target_column)]


class GameSplit:
    """A chronological split of the clean games: the earliest for training, the rest for holdout.

    For hyperparameter search, the same fraction splits the training set into fit and validation
    sets. Splits are by row count. Each boundary is computed once as a game_id, so selecting a
    split is a filter pushed down to the Parquet scan and the games are never sorted.
    """

    def __init__(self, games: DataFrame, train_share: float = TRAIN_FRACTION):
        if not 0 < train_share < 1:
            raise ValueError("train_share must lie between 0 and 1")
        self.labelled = labelled_games(games)
        self._ids = OrderStatistics.of(self.labelled, "game_id")
        train_fraction = Fraction(str(train_share))
        self.clean_rows = self._ids.count
        self.train_rows = math.floor(train_fraction * self.clean_rows)
        self.holdout_rows = self.clean_rows - self.train_rows
        self.fit_rows = math.floor(train_fraction * self.train_rows)
        self.validation_rows = self.train_rows - self.fit_rows

    def among_first(self, num_rows: int) -> Column:
        """Return a predicate matching the earliest `num_rows` clean games."""
        if not 0 < num_rows < self.clean_rows:
            return F.lit(num_rows > 0)
        return F.col("game_id") < self._ids.at(num_rows)

    @cached_property
    def is_train(self) -> Column:
        return self.among_first(self.train_rows)

    @cached_property
    def is_fit(self) -> Column:
        return self.among_first(self.fit_rows)

    @property
    def is_validation(self) -> Column:
        return self.is_train & ~self.is_fit

    @cached_property
    def games(self) -> DataFrame:
        """The labelled games with a `split` column."""
        return self.labelled.withColumn(
            "split", F.when(self.is_train, TRAIN).otherwise(HOLDOUT)
        )

    @property
    def train(self) -> DataFrame:
        return self.labelled.filter(self.is_train)

    @property
    def holdout(self) -> DataFrame:
        return self.labelled.filter(~self.is_train)

    def indexed(self) -> DataFrame:
        """Return `games` with a zero-based `row_index` in chronological order."""
        return with_position(self.games, [], "game_id", "row_index", self.clean_rows)

    def matrix(
        self,
        feature_names: Sequence[str] = features.ALL_FEATURES,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return game_id, split, target, the `keep` columns and named features for all games."""
        return with_features(
            self.games, feature_names, [*_LEADING_COLUMNS, *keep], self.clean_rows
        )

    def holdout_matrix(
        self,
        feature_names: Sequence[str] = features.ALL_FEATURES,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the holdout rows of `matrix`. History features still include training games."""
        return with_features(
            self.games,
            feature_names,
            [*_LEADING_COLUMNS, *keep],
            self.clean_rows,
            ~self.is_train,
        )

    @cached_property
    def class_counts(self) -> dict[int, int]:
        """The number of training games per observed class."""
        return dict(sorted(self.train.groupBy("target").count().collect()))

    @property
    def majority_class(self) -> int | None:
        """The most frequent training class, with ties broken by the smallest label."""
        return max(self.class_counts, key=self.class_counts.get, default=None)

    @property
    def balanced_weights(self) -> dict[int, float]:
        """Per-class sample weights that give every training class the same total weight."""
        counts = self.class_counts
        return {
            target: self.train_rows / (len(counts) * n) for target, n in counts.items()
        }
