"""Star schema maintenance: merging new players and games, and migrating the key scheme.

Each job replaces the tables it changes atomically, so an interruption never leaves a mix of old and
new tables. The output directory may be the export directory; its other tables are left unchanged.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks import schemas
from plyworks.operators import star
from plyworks.operators.lookup import LookupTable
from plyworks.sources.exports import read_export, read_exported
from plyworks.sources.plain import REPLACE, PlainTables
from plyworks.sources.scratch import materialize, workspace
from plyworks.sources.staged import StagedStore


def merge_players(
    spark: SparkSession, export_dir: str, staged_dir: str, out_dir: str
) -> DataFrame:
    """Merge staged players into the export's player dimension and publish it, preserving keys.

    Returns every dimension row with the `action` taken, 'kept' or 'inserted'.
    """
    existing = read_exported(spark, export_dir, "dim_player")
    merged = star.merge_players(existing, StagedStore(spark, staged_dir).games())
    players = materialize(merged).rows
    PlainTables(spark, out_dir).replace(
        dim_player=players.select(schemas.DIM_PLAYER.names)
    )
    return players


def _load_rekeyed_export(
    spark: SparkSession, export_dir: str, scratch_dir: str
) -> tuple[star.StarSchema, DataFrame]:
    """Return the export with hashed keys, and the fact rows quarantined for game_id conflicts."""
    export = read_export(spark, export_dir)
    deduplicated = materialize(
        star.deduplicate_by_key(export.fact_game, "game_id"), scratch_dir
    )
    conflicting_ids = LookupTable(
        deduplicated.rows.filter("conflict").select("game_id"), ["game_id"], scratch_dir
    )
    facts = deduplicated.rows.filter(~F.col("conflict")).drop("conflict")
    return star.rekey(replace(export, fact_game=facts)), conflicting_ids.attach(
        export.fact_game, how="semi"
    )


def rekey_export(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Republish an export with hashed keys, quarantining conflicts in `conflicting_games`.

    Returns the published facts, where `unresolved` counts the foreign keys that were set to null.
    """
    with workspace(spark) as scratch_dir:
        rekeyed, conflicts = _load_rekeyed_export(spark, export_dir, scratch_dir)
        published = PlainTables(spark, out_dir).replace(
            **rekeyed.tables(), conflicting_games=conflicts
        )
    return published.read("fact_game", rekeyed.fact_game.schema)


def upsert_games(
    spark: SparkSession, export_dir: str, staged_dir: str, out_dir: str
) -> DataFrame:
    """Upsert staged games into an export and publish the result with hashed keys.

    Returns every fact row with the `action` taken: 'kept', 'replaced' or 'inserted'.
    """
    store = StagedStore(spark, staged_dir)
    games = store.games()
    source = star.build_star_schema(
        games, star.build_game_features(games, store.moves())
    )
    with workspace(spark) as scratch_dir, PlainTables(spark, out_dir).change(
        REPLACE
    ) as version:
        target, conflicts = _load_rekeyed_export(spark, export_dir, scratch_dir)
        version.write(
            dim_player=target.dim_player.union(source.dim_player).distinct(),
            dim_opening=target.dim_opening.union(source.dim_opening).distinct(),
            conflicting_games=conflicts,
        )
        merged_facts = materialize(
            star.upsert(target.fact_game, source.fact_game, "game_id")
        ).rows
        version.write(fact_game=merged_facts.drop("action"))
    return merged_facts
