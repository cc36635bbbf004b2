"""Feature engineering for pairing requests, with data quality and training-serving skew checks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from plyworks.functions import features, requests
from plyworks.functions.outcomes import COLORS
from plyworks.operators.lookup import LookupTable

# Struct holding the original request columns, so they don't collide with features of the same name.
REQUEST_COLUMN = "request"

_MICROS_PER_HOUR = 3_600_000_000


def _fields(df: DataFrame) -> dict[str, Column]:
    """Return each request field as a string, whether its column is string, numeric or missing."""
    string_cols = {}
    for name in requests.REQUEST_FIELDS:
        value = F.col(name) if name in df.columns else F.lit(None)
        is_rating = name.endswith("_elo") and name in df.columns
        if is_rating and isinstance(df.schema[name].dataType, FractionalType):
            # Avoid scientific notation, which the rating parser would misread by concatenating digits.
            value = F.format_number(value, 6)
        string_cols[name] = value.cast("string")
    return string_cols


def build_request_features(df: DataFrame) -> DataFrame:
    """Return the `REQUEST_COLUMN` struct, all model features and `applied_category` per request."""
    fields = _fields(df)

    def parse_pair(parser: Callable[[Column], Column], *names: str) -> Column:
        return F.transform(F.array(*(fields[name] for name in names)), parser)

    # Parse strings once in a separate projection, then validate them in the next. Parsing fields
    # in pairs also keeps the generated methods small enough for the JVM to compile.
    parsed_cols = {
        "game_category": requests.sanitize_category(fields["game_category"]),
        "times": parse_pair(requests.read_number, "base_time", "increment"),
    }
    validated_cols = {
        "elo_diff": features.elo_diff(F.col("white_elo"), F.col("black_elo")),
        "base_time": requests.sanitize_time(F.get("times", 0)),
        "increment": requests.sanitize_time(F.get("times", 1)),
    }
    for side in COLORS:
        history = f"{side[0]}_history"
        form = f"{side[0]}_form"
        rates = f"{side}_rates"
        parsed_cols[f"{side}_elo"] = requests.sanitize_rating(fields[f"{side}_elo"])
        parsed_cols[f"{side}_is_first_game"] = features.flag(
            requests.is_missing(fields[history])
        )
        parsed_cols[rates] = parse_pair(requests.read_rate, history, form)
        winrate, recent_form = requests.sanitize_rates(F.get(rates, 0), F.get(rates, 1))
        validated_cols |= {
            f"{side}_smoothed_winrate": winrate,
            f"{side}_recent_form": recent_form,
        }

    derived_cols = features.derived_features()
    derived_cols |= features.one_hot_encode("game_category", features.CATEGORY_LEVELS)
    return (
        df.select(
            F.struct("*").alias(REQUEST_COLUMN),
            *[value.alias(name) for name, value in parsed_cols.items()],
        )
        .withColumns(validated_cols)
        .withColumns(derived_cols)
        .selectExpr(
            REQUEST_COLUMN,
            *[f"double({name}) AS {name}" for name in features.ALL_FEATURES],
            "game_category AS applied_category",
        )
    )


def with_archived_form(df: DataFrame, player_form: DataFrame) -> DataFrame:
    """Replace both players' history and form in each request with values from the archive.

    Adds `white_games_prior` and `black_games_prior`. Unknown players get null history and form.
    """
    form_lookup = LookupTable(player_form, ["username", "color"])
    color_cols = {f"_{side}_color": F.lit(color) for side, color in COLORS.items()}
    keyed_requests = df.drop("w_history", "w_form", "b_history", "b_form").withColumns(
        color_cols
    )
    enriched = keyed_requests
    for side in COLORS:
        renames = {
            "username": side,
            "color": f"_{side}_color",
            "games": f"{side}_games_prior",
            "smoothed_winrate": f"{side[0]}_history",
            "recent_form": f"{side[0]}_form",
        }
        enriched = form_lookup.attach(
            enriched, renames, keys_from=keyed_requests
        ).fillna(0, [renames["games"]])
    return enriched.drop(*color_cols)


def hourly_quality(df: DataFrame) -> DataFrame:
    """Count requests with defaulted or clipped values per UTC hour of `requested_at`."""
    fields = _fields(df)
    white_elo, black_elo = (
        requests.parse_rating(fields[f"{side}_elo"]) for side in COLORS
    )
    too_low = F.least(white_elo, black_elo) < requests.LOWEST_RATING
    too_high = F.greatest(white_elo, black_elo) > requests.HIGHEST_RATING
    cold_start = requests.is_missing(fields["w_history"]) | requests.is_missing(
        fields["b_history"]
    )
    category = requests.sanitize_category(fields["game_category"])
    micros = F.unix_micros("requested_at")
    hour_start = F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
    return df.groupBy(hour_start.alias("hour_start")).agg(
        F.count("*").alias("requests"),
        F.count_if(white_elo.isNull() | black_elo.isNull()).alias("defaulted_rating"),
        F.count_if(too_low | too_high).alias("clipped_rating"),
        F.count_if(cold_start).alias("cold_start"),
        F.count_if(category == requests.FALLBACK_CATEGORY).alias("fallback_category"),
    )


def compute_training_serving_skew(
    feature_matrix: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Run every training row through request preprocessing and count mismatches per feature.

    `feature_matrix` must contain all feature columns and `game_category`.
    """
    request_cols = [F.col(name) for name in ("base_time", "increment", "game_category")]
    for side in COLORS:
        has_history = F.col(f"{side}_is_first_game") == 0
        request_cols += [
            F.col(f"{side}_elo")
            .cast("decimal(20,0)")
            .cast("string")
            .alias(f"{side}_elo"),
            F.when(has_history, F.col(f"{side}_smoothed_winrate")).alias(
                f"{side[0]}_history"
            ),
            F.when(has_history, F.col(f"{side}_recent_form")).alias(f"{side[0]}_form"),
        ]
    values = F.array(*features.ALL_FEATURES)
    pairs = build_request_features(
        feature_matrix.select(*request_cols, values.alias("trained"))
    ).select(f"{REQUEST_COLUMN}.trained", F.posexplode(values).alias("place", "served"))
    training_value = F.col("trained")[F.col("place")]
    counts = pairs.groupBy("place").agg(
        F.count("*").alias("games"),
        F.count_if(training_value.isNull()).alias("null_in_training"),
        F.count_if(F.abs(training_value - F.col("served")) > tolerance).alias(
            "differing"
        ),
    )
    indexed_names = F.posexplode(F.lit(list(features.ALL_FEATURES))).alias(
        "place", "feature"
    )
    all_features = feature_matrix.sparkSession.range(0, 1, 1, 1).select(indexed_names)
    return all_features.join(counts, "place", "left").drop("place").fillna(0)
