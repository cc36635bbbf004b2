"""Player pools: connected components of the graph with players as nodes and games as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators.components import UNION_FIND_MAX_EDGES, component_labels
from plyworks.operators.lookup import LookupTable
from plyworks.operators.star import get_distinct_players
from plyworks.sources.scratch import materialize, workspace

# Placeholder usernames do not identify a player, so they are excluded from the graph.
ANONYMOUS_USERNAMES = ("Unknown", "")


def find_player_pools(
    games: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return each player with their `pool` (named after its minimum username) and `pool_size`."""
    players = get_distinct_players(games).filter(
        ~F.col("username").isin(*ANONYMOUS_USERNAMES)
    )
    edges = games.filter(
        ~F.col("white").isin(*ANONYMOUS_USERNAMES)
        & ~F.col("black").isin(*ANONYMOUS_USERNAMES)
    )
    with workspace(games.sparkSession) as scratch_dir:
        labels = component_labels(
            edges.select("white", "black"), scratch_dir, union_find_max_edges
        )
        members = materialize(
            players.join(
                labels.withColumnRenamed("node", "username"), "username", "left"
            ).select("username", F.coalesce("label", "username").alias("label"))
        ).rows
    pools = members.groupBy("label").agg(
        F.min("username").alias("pool"), F.count("*").alias("pool_size")
    )
    return LookupTable(pools, ["label"]).attach(members).drop("label")
