"""Streaming ingestion of dumps from a landing directory into the staged store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plyworks import schemas
from plyworks.operators.lookup import LookupTable
from plyworks.operators.star import count_moves
from plyworks.plans.ingest import stage_lines
from plyworks.sources.files import check_no_hidden_input
from plyworks.sources.lines import number_lines, with_file_split
from plyworks.sources.scratch import workspace
from plyworks.sources.staged import StagedStore
from plyworks.streaming.runner import Pace


def start_dump_ingestion(
    spark: SparkSession, landing_dir: str, staged_dir: str, options: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that stages each plain or compressed dump moved into `landing_dir`.

    Each micro-batch contains whole files and becomes one version of the store. The store's ledger
    tracks dumps by name, so replaying a batch after a restart is idempotent.
    """
    store = StagedStore(spark, staged_dir)

    def stage_batch(batch_df: DataFrame, _batch_id: int) -> None:
        check_no_hidden_input(spark, landing_dir)
        with workspace(spark) as scratch_dir:
            numbered_lines = number_lines(batch_df, scratch_dir).toDF(
                *schemas.PGN_LINES.names
            )
            stage_lines(numbered_lines, store, in_file_order=True)

    lines = with_file_split(
        options.reader(spark, landing_dir).text(landing_dir, lineSep="\n")
    )
    return options.start(spark, lines.writeStream.foreachBatch(stage_batch), staged_dir)


def games_by_dump(store: StagedStore) -> DataFrame:
    """Return ingested games keyed by dump and `game_no`, which unlike ids do not depend on arrival order."""
    games = store.read("games", schemas.GAMES_WITH_ORIGIN)
    games_with_counts = games.join(count_moves(store.read("moves")), "game_id", "left")
    first_id_lookup = LookupTable(
        store.read("dump_ledger").select("dump_name", "first_game_id"), ["dump_name"]
    )
    game_no = (F.col("game_id") - F.col("first_game_id") + 1).alias("game_no")
    return first_id_lookup.attach(games_with_counts, how="inner").select(
        "dump_name", game_no, *schemas.GAMES.names[1:], "total_moves"
    )
