"""Forecast evaluation metrics. Each metric is a single grouped aggregation of counts and sums.

A forecasts DataFrame has `target`, `prediction` and the three `PROBABILITY_COLUMNS`. Rows with a
null target are counted as skipped and excluded from all metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions.forecasts import (
    PROBABILITY_COLUMNS,
    predict_rating_baseline,
    is_valid_forecast,
    argmax_class,
    row_log_loss,
)
from plyworks.functions.outcomes import (
    BLACK_CLASS,
    CLASSES,
    DRAW_CLASS,
    WHITE_CLASS,
    encode_target,
)
from plyworks.operators.dataset import GameSplit, is_clean

TOTAL_LABEL = "All"


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(condition.cast("int"))


def accuracy() -> Column:
    """Return the fraction of games predicted correctly."""
    return fraction_where(F.col("prediction") == F.col("target")).alias("accuracy")


def log_loss() -> Column:
    """Return the mean negative log-likelihood of the true outcome."""
    return F.avg(row_log_loss(F.col("target"))).alias("log_loss")


def brier_score(class_index: int) -> Column:
    """Return the mean squared error between a class's probability and its 0/1 outcome."""
    observed = (F.col("target") == class_index).cast("int")
    return F.avg(F.pow(F.col(PROBABILITY_COLUMNS[class_index]) - observed, 2))


def recall(class_index: int) -> Column:
    """Return the recall for a class: 0 if it has no games, or null if no rows are usable."""
    class_recall = fraction_where(
        F.when(F.col("target") == class_index, F.col("prediction") == class_index)
    )
    return F.when(F.count("target") > 0, F.coalesce(class_recall, F.lit(0.0)))


def macro_f1() -> Column:
    """Return the unweighted mean F1 over the classes present in the targets or predictions."""
    f1_sum, classes_seen = F.lit(0.0), F.lit(0)
    for class_index in CLASSES:
        actual = F.col("target") == class_index
        predicted = F.col("prediction") == class_index
        occurrences = F.count_if(actual) + F.count_if(predicted)
        f1_sum += 2 * F.count_if(actual & predicted) / F.greatest(occurrences, F.lit(1))
        classes_seen += F.least(occurrences, F.lit(1))
    return F.try_divide(f1_sum, classes_seen).alias("macro_f1")


def row_counts() -> list[Column]:
    """Return the `usable_rows` and `skipped_rows` aggregate expressions."""
    skipped = F.count_if(F.col("target").isNull())
    return [F.count("target").alias("usable_rows"), skipped.alias("skipped_rows")]


def forecasts_from_stored(scored: DataFrame) -> DataFrame:
    """Convert stored rows with a `probability` array into a forecasts DataFrame."""
    probability = F.col("probability")
    target = F.when(is_valid_forecast(F.col("target"), probability), F.col("target"))
    columns = {
        name: F.get(probability, index)
        for index, name in enumerate(PROBABILITY_COLUMNS)
    }
    prediction = F.when(
        F.col("target").isNotNull(), argmax_class(list(columns.values()))
    )
    return scored.withColumn("target", target).withColumns(
        {**columns, "prediction": prediction}
    )


def forecast_metrics(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, accuracy, macro F1, log loss, draw recall and Brier scores per group."""
    return forecasts.groupBy(*by).agg(
        *row_counts(),
        accuracy(),
        macro_f1(),
        log_loss(),
        F.count_if(F.col("prediction") == DRAW_CLASS).alias("draws_predicted"),
        recall(DRAW_CLASS).alias("draw_recall"),
        brier_score(WHITE_CLASS).alias("brier_white"),
        brier_score(BLACK_CLASS).alias("brier_black"),
    )


def confusion_counts(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all nine confusion matrix cells (actual, predicted, n) per group, including zeros."""
    cell_index = F.col("target") * len(CLASSES) + F.col("prediction")
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.count_if(cell_index == actual * len(CLASSES) + predicted).alias("n"),
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return (
        forecasts.groupBy(*by)
        .agg(F.array(*cells).alias("cells"))
        .select(*by, F.inline("cells"))
    )


def calibration(
    forecasts: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed rate per class and probability bin."""
    forecast = F.col("forecast")
    return (
        forecasts.filter(F.col("target").isNotNull())
        .select(
            *by,
            "target",
            F.posexplode(F.array(*PROBABILITY_COLUMNS)).alias("class_no", "forecast"),
        )
        .withColumn(
            "bin",
            F.least(F.floor(num_bins * forecast), F.lit(num_bins - 1)).cast("int"),
        )
        .groupBy(*by, "class_no", "bin")
        .agg(
            F.count("*").alias("n"),
            F.avg(forecast).alias("mean_forecast"),
            fraction_where(F.col("target") == F.col("class_no")).alias("observed_rate"),
        )
    )


def rating_baseline_accuracy(majority_class: int | None) -> Column:
    """Return the accuracy of the higher-rating-wins baseline, using the majority class for ties."""
    predicted = predict_rating_baseline(F.lit(majority_class))
    return fraction_where(predicted.eqNullSafe(F.col("target"))).alias(
        "higher_elo_accuracy"
    )


def metrics_by_segment(
    forecasts: DataFrame, segments: Sequence[str], majority_class: int | None
) -> DataFrame:
    """Compare the model with the rating baseline per segment, with totals labelled `All`."""
    metrics = forecasts.cube(*segments).agg(
        F.count("*").alias("games"),
        accuracy(),
        log_loss(),
        rating_baseline_accuracy(majority_class),
    )
    return metrics.fillna(TOTAL_LABEL, list(segments))


def baseline_summary(games: DataFrame, split: GameSplit) -> DataFrame:
    """Return one row of cleaning counts, outcome shares and both baselines' holdout accuracy."""
    target = F.col("target")
    majority = F.lit(split.majority_class).cast("int")
    is_evaluated = ~split.is_train & majority.isNotNull()

    def count_literal(name: str, row_count: int) -> Column:
        return F.lit(row_count).cast("long").alias(name)

    initial_count = F.count("*")
    dropped_count = F.count_if(target.isNull())
    return games.withColumn("target", F.when(is_clean(), encode_target())).agg(
        initial_count.alias("initial_rows"),
        F.count(target).alias("clean_rows"),
        dropped_count.alias("dropped_rows"),
        F.try_divide(100 * dropped_count, initial_count).alias("dropped_percent"),
        fraction_where(target == WHITE_CLASS).alias("white_win_share"),
        fraction_where(target == BLACK_CLASS).alias("black_win_share"),
        fraction_where(target == DRAW_CLASS).alias("draw_share"),
        count_literal("train_rows", split.train_rows),
        count_literal("holdout_rows", split.holdout_rows),
        majority.alias("majority_class"),
        fraction_where(F.when(is_evaluated, target == majority)).alias(
            "majority_accuracy"
        ),
        fraction_where(
            F.when(is_evaluated, target == predict_rating_baseline(majority))
        ).alias("higher_elo_accuracy"),
    )


def outcome_shares(split_games: DataFrame) -> DataFrame:
    """Compute each result's share by split and game category, plus an `All` total per split."""
    counts = (
        split_games.groupBy("split", "game_category", "result")
        .count()
        .withColumn(
            "game_category", F.explode(F.array("game_category", F.lit(TOTAL_LABEL)))
        )
        .groupBy("split", "game_category", "result")
        .agg(F.sum("count").alias("games"))
    )
    category_total = F.sum("games").over(Window.partitionBy("split", "game_category"))
    return counts.withColumn("share", F.col("games") / category_total)
