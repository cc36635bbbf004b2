"""Queries that evaluate the stored predictions of earlier model runs."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import metrics
from plyworks.operators.audit import check_monotonic
from plyworks.sources.tables import read_table

_VALID_PREDICTIONS_SQL = """
SELECT *, list_position(probability, list_max(probability)) - 1 AS prediction FROM scored_games
WHERE target IN (0, 1, 2) AND len(probability) = 3
  AND len([p FOR p IN probability IF p BETWEEN 0 AND 1]) = 3
"""

RUN_METRICS_SQL = f"""
WITH usable AS ({_VALID_PREDICTIONS_SQL}), f1 AS (
    SELECT run_name, 2 * count(*) FILTER (target = prediction)
                     / (count(*) + count(*) FILTER (target = prediction)) AS score
    FROM (SELECT *, unnest(list_distinct([target, prediction])) AS class_no FROM usable)
    GROUP BY run_name, class_no
)
SELECT run_name, count(target) AS usable_rows, any_value(total) - count(target) AS skipped_rows,
       avg((target = prediction)::INT) AS accuracy,
       (SELECT avg(score) FROM f1 WHERE f1.run_name = runs.run_name) AS macro_f1,
       avg(-ln(greatest(probability[target + 1], 1e-15))) FILTER (target IS NOT NULL) AS log_loss,
       count(*) FILTER (prediction = 2) AS draws_predicted,
       if(count(target) = 0, NULL, coalesce(avg((prediction = 2)::INT) FILTER (target = 2), 0))
           AS draw_recall,
       avg(pow(probability[1] - (target = 0)::INT, 2)) AS brier_white,
       avg(pow(probability[2] - (target = 1)::INT, 2)) AS brier_black
FROM (SELECT run_name, count(*) AS total FROM scored_games GROUP BY ALL) runs
LEFT JOIN usable USING (run_name) GROUP BY run_name
"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.forecasts_from_stored(read_table(spark, data_dir, "scored_games"))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, macro F1, log loss, draw recall and Brier scores for each run."""
    return metrics.forecast_metrics(_read_predictions(spark, data_dir), ["run_name"])


CONFUSION_SQL = f"""
WITH cells AS (
    SELECT run_name, (cell // 3)::INT AS actual, (cell % 3)::INT AS predicted
    FROM (SELECT DISTINCT run_name, unnest(range(9)) AS cell FROM scored_games)
)
SELECT cells.*, count(target) AS n FROM cells LEFT JOIN ({_VALID_PREDICTIONS_SQL}) usable
    ON usable.run_name = cells.run_name AND target = actual AND prediction = predicted
GROUP BY ALL
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3x3 confusion matrix for each run, including zero-count cells."""
    return metrics.confusion_counts(_read_predictions(spark, data_dir), ["run_name"])


CALIBRATION_SQL = f"""
SELECT run_name, class_no, least(floor(10 * p), 9)::INT AS bin, count(*) AS n,
       avg(p) AS mean_forecast, avg((target = class_no)::INT) AS observed_rate
FROM (SELECT *, unnest(probability) AS p, unnest([0, 1, 2]) AS class_no FROM ({_VALID_PREDICTIONS_SQL}))
GROUP BY ALL
"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency in ten bins, per run and class."""
    return metrics.calibration(_read_predictions(spark, data_dir), ["run_name"])


RUN_ORDER_SQL = """
SELECT run_name, count(*) AS row_count, count(*) FILTER (descends) AS descents,
       min(row_no) FILTER (descends) AS first_descent_row_no, descents = 0 AS is_chronological
FROM (
    SELECT *, game_id < lag(game_id) OVER (PARTITION BY run_name ORDER BY row_no) AS descends
    FROM (SELECT DISTINCT run_name, row_no, game_id FROM scored_games)
) GROUP BY run_name
"""


def holdout_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's games are chronological, and report the first out-of-order row."""
    return check_monotonic(
        read_table(spark, data_dir, "scored_games"), "run_name", "row_no", "game_id"
    )
