"""Scoring jobs: win and draw percentages for pairings that have not been played yet."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.forecasts import (
    PERCENTAGE_COLUMNS,
    PROBABILITY_COLUMNS,
    as_percent,
)
from plyworks.functions.requests import REQUEST_FIELDS
from plyworks.modeling.model import OutcomeModel
from plyworks.operators.dataset import labelled_games
from plyworks.operators.history import current_form
from plyworks.operators.requests import REQUEST_COLUMN, build_request_features
from plyworks.sources import sheets
from plyworks.sources.plain import PlainTables
from plyworks.sources.scratch import materialize, workspace
from plyworks.sources.tables import TableFolder

SHEET_COLUMNS = ("board", "white", "black", *REQUEST_FIELDS)
SHEET_RENAMES = {"White Rating": "white_elo", "Black Rating": "black_elo"}


@dataclass(frozen=True)
class ScoredSheets:
    """The output of `score_sheets`: predictions and quarantined malformed lines."""

    forecasts: DataFrame
    quarantine: DataFrame


def with_predictions(model: OutcomeModel, requests: DataFrame) -> DataFrame:
    """Append the three outcome percentages and the sanitized inputs to the original requests.

    Request fields may be strings, numeric or missing. There is no shuffle, so this also works on
    streaming DataFrames.
    """
    return model.transform(build_request_features(requests)).select(
        f"{REQUEST_COLUMN}.*",
        *[
            as_percent(F.col(p)).alias(name)
            for p, name in zip(PROBABILITY_COLUMNS, PERCENTAGE_COLUMNS)
        ],
        F.col("white_elo").cast("int").alias("sanitized_white_elo"),
        F.col("black_elo").cast("int").alias("sanitized_black_elo"),
        "applied_category",
    )


def score_requests(model_path: str, requests: DataFrame) -> DataFrame:
    """Load the model from `model_path` and score the requests using `with_predictions`."""
    return with_predictions(
        OutcomeModel.load(requests.sparkSession, model_path), requests
    )


def score_sheets(
    spark: SparkSession,
    model_path: str,
    sources: Sequence[str],
    destination: str,
    renames: Mapping[str, str] = SHEET_RENAMES,
) -> ScoredSheets:
    """Score CSV sheets, and publish `forecasts` as CSV and malformed lines as `quarantine`.

    The output CSV has the union of all sheets' columns, followed by the percentages.
    """
    model = OutcomeModel.load(spark, model_path)
    with workspace(spark) as scratch_dir, TableFolder(
        spark, destination
    ).new_version() as version:
        lines = sheets.read_sheet_lines(spark, sources, scratch_dir)
        parsed, extra_names = sheets.parse_sheets(
            lines, SHEET_COLUMNS, renames, scratch_dir
        )
        parsed = materialize(parsed, scratch_dir).rows
        valid_rows = parsed.filter(F.isnull("problem")).drop("line", "problem")
        known_columns = valid_rows.drop("own_fields").columns
        extra_columns = sheets.expand_extra_columns(
            extra_names, taken=[*known_columns, *PERCENTAGE_COLUMNS]
        )
        predictions = with_predictions(model, valid_rows).select(
            *known_columns, *extra_columns, *PERCENTAGE_COLUMNS
        )
        quarantine = parsed.dropna(subset="problem").select(*lines.columns, "problem")
        sheets.write_csv(predictions, version.table_path("forecasts"))
        version.write(quarantine=quarantine)
    return ScoredSheets(
        sheets.read_csv(spark, version.table_path("forecasts"), predictions.schema),
        version.read("quarantine", quarantine.schema),
    )


def publish_player_form(games: DataFrame, out_dir: str) -> DataFrame:
    """Publish `player_form`: the history features for each player's next scoring request."""
    form = current_form(labelled_games(games))
    return (
        PlainTables(games.sparkSession, out_dir)
        .replace(player_form=form)
        .read("player_form")
    )
