"""Build the flat feature table, and build, rekey and merge the star schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks import schemas
from plyworks.functions import clocks
from plyworks.functions.features import elo_diff
from plyworks.functions.keys import opening_key, player_key
from plyworks.operators.lookup import LookupTable

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "white_player_id": "dim_player",
    "black_player_id": "dim_player",
    "opening_id": "dim_opening",
}


@dataclass(frozen=True)
class StarSchema:
    """The dimension tables and the game fact table. Each table's first column is its key."""

    dim_player: DataFrame
    dim_opening: DataFrame
    fact_game: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables by name, dimensions first."""
        return dict(vars(self))


def with_pregame_columns(games: DataFrame) -> DataFrame:
    """Add elo_diff, base_time, increment and game_category to staged games."""
    time_control = F.col("time_control")
    return games.withColumns(
        {
            "elo_diff": elo_diff(F.col("white_elo"), F.col("black_elo")),
            "base_time": clocks.base_time(time_control),
            "increment": clocks.increment(time_control),
        }
    ).withColumn("game_category", clocks.game_category(F.col("base_time")))


def count_moves(moves: DataFrame) -> DataFrame:
    """Count the plies per game_id."""
    return moves.groupBy("game_id").agg(F.count("*").alias("total_moves"))


def build_game_features(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Return each game with its pre-game columns and move count (null if it has no moves).

    Moves are aggregated to one row per game before the join, so long games cannot skew it.
    """
    enriched = with_pregame_columns(games).join(count_moves(moves), "game_id", "left")
    return enriched.select(schemas.FEATURES.names)


def get_distinct_players(games: DataFrame) -> DataFrame:
    """Return the distinct usernames across the white and black columns."""
    return games.select(
        F.explode(F.array("white", "black")).alias("username")
    ).distinct()


def dim_player(games: DataFrame) -> DataFrame:
    """Build the player dimension with hashed surrogate keys."""
    return get_distinct_players(games).select(
        player_key("username").alias("player_id"), "username"
    )


def dim_opening(games: DataFrame) -> DataFrame:
    """Build the opening dimension with a hashed surrogate key per (eco, opening) pair."""
    openings = games.select("eco", "opening").distinct()
    return openings.select(opening_key().alias("opening_id"), "eco", "opening")


def fact_game(features: DataFrame) -> DataFrame:
    """Build the fact table from the output of `build_game_features`.

    Foreign keys are hashed directly from the natural keys, which avoids three joins.
    """
    foreign_keys = {
        "white_player_id": player_key("white"),
        "black_player_id": player_key("black"),
        "opening_id": opening_key(),
    }
    return features.withColumns(foreign_keys).select(schemas.FACT_GAME.names)


def build_star_schema(games: DataFrame, features: DataFrame) -> StarSchema:
    """Build the star schema from staged games and their `build_game_features` output."""
    return StarSchema(dim_player(games), dim_opening(games), fact_game(features))


def with_player_keys(games: DataFrame, players: DataFrame) -> DataFrame:
    """Look up both player keys in a dimension with one row per username and any key scheme."""
    player_lookup = LookupTable(players, ["username"])
    enriched = games
    for side in ("white", "black"):
        renames = {"username": side, "player_id": f"{side}_player_id"}
        enriched = player_lookup.attach(enriched, renames, keys_from=games)
    return enriched


def with_opening_key(games: DataFrame, openings: DataFrame) -> DataFrame:
    """Look up the opening key in a dimension with one row per (eco, opening) pair."""
    return LookupTable(
        openings.select(schemas.DIM_OPENING.names), ["eco", "opening"]
    ).attach(games)


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Join white, black, eco and opening onto the fact table. Dimension keys must be unique."""
    facts = LookupTable(star.dim_opening, ["opening_id"]).attach(star.fact_game)
    player_lookup = LookupTable(star.dim_player, ["player_id"])
    for side in ("white", "black"):
        renames = {"player_id": f"{side}_player_id", "username": side}
        facts = player_lookup.attach(facts, renames, keys_from=star.fact_game)
    return facts


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, with a `conflict` flag set where the duplicates differed."""
    values = F.struct(*(column for column in df.columns if column != key))
    aggregated = df.groupBy(key).agg(
        F.min(values).alias("_least"), F.max(values).alias("_most")
    )
    return aggregated.select(
        key, "_least.*", (F.col("_least") != F.col("_most")).alias("conflict")
    )


def _merge_dimension(
    existing: DataFrame, incoming: DataFrame, key: str, new_key: Column
) -> DataFrame:
    valid_existing = existing.dropna(subset=incoming.columns).select(
        key, *incoming.columns
    )
    combined = valid_existing.unionByName(incoming, allowMissingColumns=True)
    return combined.groupBy(incoming.columns).agg(
        F.coalesce(F.min(key), new_key).alias(key),
        F.when(F.min(key).isNull(), "inserted").otherwise("kept").alias("action"),
    )


def merge_players(existing: DataFrame, games: DataFrame) -> DataFrame:
    """Merge the players in `games` into a player dimension, recording each row's `action`.

    Existing usernames keep their key, the smallest if they have several. New ones get a hashed key.
    """
    return _merge_dimension(
        existing, get_distinct_players(games), "player_id", player_key("username")
    )


def merge_openings(existing: DataFrame, games: DataFrame) -> DataFrame:
    """Merge the openings in `games` into an opening dimension, as `merge_players` does."""
    return _merge_dimension(
        existing, games.select("eco", "opening"), "opening_id", opening_key()
    )


def _build_key_mapping(dimension: DataFrame, key: str, new_key: Column) -> DataFrame:
    """Map each old key that has exactly one non-null natural key to its new hashed key."""
    unambiguous = deduplicate_by_key(dimension.dropna(), key).filter(~F.col("conflict"))
    return unambiguous.withColumnRenamed(key, "old_key").withColumn(key, new_key)


def rekey(star: StarSchema) -> StarSchema:
    """Migrate a star schema with one fact row per game from any key scheme to hashed keys.

    Orphaned or ambiguous foreign keys become null and are counted in an extra fact column,
    `unresolved`. Every existing dimension member without nulls is kept.
    """
    player_lookup = LookupTable(
        _build_key_mapping(star.dim_player, "player_id", player_key("username")),
        ["old_key"],
    )
    opening_lookup = LookupTable(
        _build_key_mapping(star.dim_opening, "opening_id", opening_key()), ["old_key"]
    )
    lookups = {
        "dim_player": (player_lookup, "player_id"),
        "dim_opening": (opening_lookup, "opening_id"),
    }

    old_facts = star.fact_game.withColumnsRenamed(
        {key: f"old_{key}" for key in FOREIGN_KEYS}
    )
    facts, unresolved = old_facts, F.lit(0)
    for key, dimension in FOREIGN_KEYS.items():
        lookup, new_key = lookups[dimension]
        facts = lookup.attach(
            facts, {"old_key": f"old_{key}", new_key: key}, keys_from=old_facts
        )
        unresolved += (F.col(f"old_{key}").isNotNull() & F.col(key).isNull()).cast(
            "int"
        )

    usernames = star.dim_player.select("username").dropna().distinct()
    return StarSchema(
        usernames.select(player_key("username").alias("player_id"), "username"),
        dim_opening(star.dim_opening.dropna()),
        facts.select(*schemas.FACT_GAME.names, unresolved.alias("unresolved")),
    )


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert `source` into `target`, recording each row's `action`.

    Keys must be unique in both tables. A source row replaces the entire matching target row.
    """
    values = F.struct(*(column for column in source.columns if column != key))
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        target.select(key, values.alias("old"))
        .join(source.select(key, values.alias("new")), key, "full")
        .select(key, F.coalesce(new, old).alias("row"), action.alias("action"))
        .select(key, "row.*", "action")
    )
