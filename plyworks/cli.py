"""Command-line interface: `python -m plyworks <command> --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from plyworks.functions.features import FEATURE_SETS
from plyworks.modeling.model import OutcomeModel
from plyworks.modeling.search import TRIALS, propose
from plyworks.operators.dataset import GameSplit
from plyworks.operators.play import game_detail
from plyworks.plans import audits, evaluation, maintenance, scoring, training
from plyworks.plans.ingest import READINGS, ingest_dumps
from plyworks.plans.load import load_star
from plyworks.plans.refresh import refresh_warehouse
from plyworks.plans.release import release_model
from plyworks.plans.reports import show
from plyworks.plans.transform import archive_features, publish_star
from plyworks.queries import catalog
from plyworks.session import build_session
from plyworks.sources.snapshots import games_for_modeling
from plyworks.sources.staged import read_games, read_moves
from plyworks.sources.warehouse import Connection, Warehouse
from plyworks.streaming import dumps, form, metrics, requests, star
from plyworks.streaming.runner import Pace


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


_KEY_VALUE_OPTIONS = {"action": "append", "default": [], "type": _assignment}
_ARGUMENTS = {
    "dumps": {"nargs": "+", "help": "PGN files (plain or .zst), folders or patterns"},
    "staged": {"help": "folder of the staged store"},
    "star": {"help": "folder of an exported star"},
    "snapshots": {"help": "folder that holds the feature snapshots"},
    "games": {
        "help": "a folder of feature snapshots (the newest is used) or a staged store"
    },
    "model": {"help": "folder of the saved model"},
    "work": {"help": "folder in which all stages keep their results"},
    "out": {"help": "output folder"},
    "requests": {"help": "Parquet table of pairing requests"},
    "sheets": {"nargs": "+", "help": "CSV files, folders or patterns"},
    "landing": {"help": "folder into which finished files are moved"},
    "moves_landing": {"help": "folder into which finished files of moves are moved"},
    "game_id": {"type": int},
    "name": {
        "choices": sorted(catalog()),
        "metavar": "name",
        "help": "see the command `queries`",
    },
    "tables": {"help": "folder of Parquet tables"},
    "--out": {
        "help": "write the whole result to this new folder instead of showing its start"
    },
    "--model": {"help": "save the refitted best model to this folder"},
    "--snapshots": {"help": "also archive a feature snapshot under this folder"},
    "--chunk-size": {"type": int, "help": "the most games per staged file"},
    "--moves": {
        "choices": list(READINGS),
        "default": "verbatim",
        "help": "how to read movetext",
    },
    "--features": {"choices": list(FEATURE_SETS), "default": "full"},
    "--trials": {"type": int, "default": TRIALS},
    "--periods": {"type": int, "default": 5},
    "--archive": {
        "help": "folder of games and moves from before the staged store; only read"
    },
    "--seed": {"type": int, "default": 42},
    "--rename": {**_KEY_VALUE_OPTIONS, "metavar": "HEADER=FIELD"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep watching, e.g. '1 minute'; else run once",
    },
    "--files-per-batch": {"type": int},
}
_TRIGGER_ARGUMENTS = ("--every", "--files-per-batch")

Command = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given `_ARGUMENTS` entries."""

    def decorator(handler: Command) -> Command:
        _COMMANDS[handler] = arg_names
        return handler

    return decorator


def _get_trigger_config(args: argparse.Namespace) -> Pace:
    return Pace(args.files_per_batch, args.every)


@_register_command("dumps", "staged", "--chunk-size", "--moves")
def ingest(spark, args):
    """Ingest new dumps into the staged store."""
    store = ingest_dumps(spark, args.dumps, args.staged, args.chunk_size, args.moves)
    show(
        "Staged dumps",
        store.read("dump_ledger").orderBy("last_game_id", ascending=False),
    )


@_register_command("staged", "star", "--snapshots")
def transform(spark, args):
    """Build and publish the star schema from the staged games."""
    publish_star(spark, args.staged, args.star, args.snapshots)


@_register_command("staged", "snapshots")
def snapshot(spark, args):
    """Archive a timestamped feature snapshot of the staged games."""
    archive_features(spark, args.staged, args.snapshots)


@_register_command("star", "out")
def load(spark, args):
    """Validate a star schema export and append it to the warehouse set by the DB_* variables."""
    report = load_star(
        args.star, Warehouse(spark, Connection.from_environment()), args.out
    )
    counts_df = report.read("load_outcomes").groupBy("table_name", "outcome").count()
    show("Load outcomes", counts_df.orderBy("table_name", "outcome"))


@_register_command("dumps", "work", "--archive")
def refresh(spark, args):
    """Incrementally ingest, transform and load new data, resuming any interrupted run."""
    warehouse = Warehouse(spark, Connection.from_environment())
    refresh_warehouse(args.dumps, args.work, warehouse, args.archive)


@_register_command("star", "staged", "out")
def merge_players(spark, args):
    """Merge the staged players into the player dimension, preserving existing keys."""
    merged_df = maintenance.merge_players(spark, args.star, args.staged, args.out)
    show("Players", merged_df.groupBy("action").count())


@_register_command("star", "out")
def rekey(spark, args):
    """Migrate a star schema export from legacy keys to hashed keys."""
    facts_df = maintenance.rekey_export(spark, args.star, args.out)
    show("Games by keys that did not resolve", facts_df.groupBy("unresolved").count())


@_register_command("star", "staged", "out")
def upsert(spark, args):
    """Upsert the staged games into a star schema export by game id."""
    facts_df = maintenance.upsert_games(spark, args.star, args.staged, args.out)
    show("Games", facts_df.groupBy("action").count())


@_register_command("staged")
def audit_staged(spark, args):
    """Check that staged games and moves are consistent."""
    show("Staged tables", audits.audit_staged(spark, args.staged))


@_register_command("star")
def audit_star(spark, args):
    """Report the table sizes, game categories and duplicate keys of a star schema export."""
    show(
        "Exported star",
        audits.audit_export(spark, args.star).orderBy("section", "item"),
    )


@_register_command("staged", "game_id")
def game(spark, args):
    """Show one game's players and first plies."""
    tables = read_games(spark, args.staged), read_moves(spark, args.staged)
    show(f"Game {args.game_id}", game_detail(*tables, args.game_id))


@_register_command("snapshots")
def baseline(spark, args):
    """Evaluate the majority-class and higher-rating baselines on the latest snapshot."""
    show("Baselines", training.baselines_from_snapshot(spark, args.snapshots).report)


@_register_command("games", "model", "--features")
def train(spark, args):
    """Train and save a model, and report its holdout metrics."""
    training.train_model(
        games_for_modeling(spark, args.games), args.model, args.features
    )


@_register_command("games", "--trials", "--seed", "--model")
def tune(spark, args):
    """Tune hyperparameters on a time-ordered validation set."""
    games = games_for_modeling(spark, args.games)
    search = training.tune_model(games, propose(args.trials, args.seed))
    show("Trials", search.trials.orderBy("validation_log_loss"))
    if args.model:
        search.model.save(spark, args.model)


@_register_command("staged", "snapshots", "model")
def release(spark, args):
    """Snapshot the staged games, then train, save and report on the production model."""
    show("Release", release_model(spark, args.staged, args.snapshots, args.model))


@_register_command("games", "--periods")
def backtest(spark, args):
    """Run an expanding-window backtest against the rating baseline."""
    periods_df = training.walk_forward(
        games_for_modeling(spark, args.games), args.periods
    )
    show("Periods", periods_df.orderBy("period"))


@_register_command("games")
def compare_features(spark, args):
    """Compare the three feature sets on the same holdout."""
    show(
        "Feature sets",
        training.compare_feature_sets(games_for_modeling(spark, args.games)),
    )


@_register_command("games")
def compare_weighting(spark, args):
    """Compare models with and without balanced class weights."""
    show(
        "Class weighting",
        training.compare_weighting(games_for_modeling(spark, args.games)),
    )


@_register_command("model", "games")
def explain(spark, args):
    """Rank a model's features by their Shapley values on the holdout."""
    model = OutcomeModel.load(spark, args.model)
    games = games_for_modeling(spark, args.games)
    show("Feature impact", evaluation.explain_model(model, games))


@_register_command("model", "games")
def explain_classes(spark, args):
    """Rank a model's features for each outcome class on the full holdout."""
    model = OutcomeModel.load(spark, args.model)
    games = games_for_modeling(spark, args.games)
    attributions = model.attributions(GameSplit(games).holdout_matrix(model.features))
    ranked_df = evaluation.impact_by_class(attributions).orderBy(
        "class_no", "class_rank"
    )
    show("Feature impact by class", ranked_df)


@_register_command("staged", "out")
def player_form(spark, args):
    """Publish each player's current win rate and form."""
    scoring.publish_player_form(read_games(spark, args.staged), args.out)


@_register_command("model", "requests", "out")
def score(spark, args):
    """Append win and draw percentages to a table of requests."""
    scoring.score_requests(args.model, spark.read.parquet(args.requests)).write.parquet(
        args.out
    )


@_register_command("model", "sheets", "out", "--rename")
def score_sheets(spark, args):
    """Score tournament CSV sheets and write the forecasts as CSV."""
    column_mapping = scoring.SHEET_RENAMES | dict(args.rename)
    result = scoring.score_sheets(
        spark, args.model, args.sheets, args.out, column_mapping
    )
    show("Quarantined lines", result.quarantine.groupBy("problem").count())


@_register_command("landing", "staged", *_TRIGGER_ARGUMENTS)
def watch_dumps(spark, args):
    """Ingest dumps as they arrive in the landing directory."""
    dumps.start_dump_ingestion(
        spark, args.landing, args.staged, _get_trigger_config(args)
    ).awaitTermination()


@_register_command("landing", "moves_landing", "out", *_TRIGGER_ARGUMENTS)
def watch_star(spark, args):
    """Update the star schema as game and move files arrive."""
    query = star.start_star_stream(
        spark, args.landing, args.moves_landing, args.out, _get_trigger_config(args)
    )
    query.awaitTermination()


@_register_command("landing", "out", *_TRIGGER_ARGUMENTS)
def watch_form(spark, args):
    """Update player form as game files arrive."""
    form.start_form_stream(
        spark, args.landing, args.out, _get_trigger_config(args)
    ).awaitTermination()


@_register_command("model", "landing", "out", *_TRIGGER_ARGUMENTS)
def watch_requests(spark, args):
    """Score each pairing request once as request files arrive."""
    query = requests.start_scoring_stream(
        spark, args.model, args.landing, args.out, _get_trigger_config(args)
    )
    query.awaitTermination()


@_register_command("landing", "out", *_TRIGGER_ARGUMENTS)
def watch_quality(spark, args):
    """Compute hourly counts of requests that needed defaults or clipping."""
    requests.start_quality_stream(
        spark, args.landing, args.out, _get_trigger_config(args)
    ).awaitTermination()


@_register_command("landing", "out", *_TRIGGER_ARGUMENTS)
def watch_metrics(spark, args):
    """Update each run's accuracy and log loss as labelled forecasts arrive."""
    metrics.start_metrics_stream(
        spark, args.landing, args.out, _get_trigger_config(args)
    ).awaitTermination()


@_register_command("name", "tables", "--out")
def query(spark, args):
    """Run a predefined query on a directory of tables."""
    result_df = catalog()[args.name](spark, args.tables)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        show(args.name, result_df)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plyworks", description="Chess game analytics on Spark."
    )
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **_KEY_VALUE_OPTIONS
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in catalog().items():
            print(f"{name:28} {query_fn.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(build_session(dict(args.conf)), args)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"plyworks: {exc}") from exc
