"""Explicit schemas for every stored table, so that no job depends on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DOUBLE = DoubleType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


PGN_LINES = _build_schema(dump_name=_TEXT, line_no=_LONG, line=BinaryType())

GAMES = _build_schema(
    game_id=_LONG,
    event=_TEXT,
    white=_TEXT,
    black=_TEXT,
    white_elo=_LONG,
    black_elo=_LONG,
    result=_TEXT,
    time_control=_TEXT,
    opening=_TEXT,
    eco=_TEXT,
)
GAMES_WITH_ORIGIN = _build_schema(*GAMES, dump_name=_TEXT)
MOVES = _build_schema(
    game_id=_LONG, move_number=_LONG, color=_TEXT, san=_TEXT, clock=_TEXT, ply=_LONG
)
MAINLINE_MOVES = _build_schema(
    game_id=_LONG,
    ply=_LONG,
    move_number=_LONG,
    color=_TEXT,
    san=_TEXT,
    clock_seconds=_DOUBLE,
)
REJECTS = _build_schema(
    dump_name=_TEXT,
    record_no=_LONG,
    first_line_no=_LONG,
    last_line_no=_LONG,
    header=_TEXT,
    movetext=_TEXT,
    reason=_TEXT,
)
DUMP_LEDGER = _build_schema(
    dump_name=_TEXT,
    line_count=_LONG,
    invalid_lines=_LONG,
    game_count=_LONG,
    reject_count=_LONG,
    first_game_id=_LONG,
    last_game_id=_LONG,
)

FEATURES = _build_schema(
    *GAMES,
    elo_diff=_LONG,
    base_time=_INT,
    increment=_INT,
    game_category=_TEXT,
    total_moves=_LONG
)

DIM_PLAYER = _build_schema(player_id=_LONG, username=_TEXT)
DIM_OPENING = _build_schema(opening_id=_LONG, eco=_TEXT, opening=_TEXT)
FACT_GAME = _build_schema(
    game_id=_LONG,
    white_player_id=_LONG,
    black_player_id=_LONG,
    opening_id=_LONG,
    white_elo=_LONG,
    black_elo=_LONG,
    elo_diff=_LONG,
    result=_TEXT,
    game_category=_TEXT,
    total_moves=_LONG,
)
LOAD_OUTCOMES = _build_schema(table_name=_TEXT, row_key=_LONG, outcome=_TEXT)

PLAYER_FORM = _build_schema(
    username=_TEXT,
    color=_TEXT,
    games=_LONG,
    points=_DOUBLE,
    last_game_id=_LONG,
    smoothed_winrate=_DOUBLE,
    recent_form=_DOUBLE,
)

PAIRINGS = _build_schema(
    request_id=_LONG,
    requested_at=TimestampType(),
    white=_TEXT,
    black=_TEXT,
    white_elo=_TEXT,
    black_elo=_TEXT,
    base_time=_TEXT,
    increment=_TEXT,
    game_category=_TEXT,
    w_history=_TEXT,
    w_form=_TEXT,
    b_history=_TEXT,
    b_form=_TEXT,
)
ANSWERS = _build_schema(
    request_id=_LONG,
    requested_at=TimestampType(),
    white_win_prob=_DOUBLE,
    black_win_prob=_DOUBLE,
    draw_prob=_DOUBLE,
    applied_category=_TEXT,
)
HOURLY_QUALITY = _build_schema(
    hour_start=TimestampType(),
    requests=_LONG,
    defaulted_rating=_LONG,
    clipped_rating=_LONG,
    cold_start=_LONG,
    fallback_category=_LONG,
)
SHEET_LINES = _build_schema(sheet_name=_TEXT, line_no=_LONG, line=_TEXT)
SCORED_GAMES = _build_schema(
    game_id=_LONG,
    run_name=_TEXT,
    row_no=_LONG,
    target=_INT,
    probability=ArrayType(_DOUBLE),
)
RUN_METRICS = _build_schema(
    run_name=_TEXT,
    usable_rows=_LONG,
    skipped_rows=_LONG,
    accuracy=_DOUBLE,
    log_loss=_DOUBLE,
)
MODEL_TREES = _build_schema(
    round_no=_INT,
    class_no=_INT,
    node_no=_INT,
    feature=_TEXT,
    threshold=_DOUBLE,
    left_no=_INT,
    right_no=_INT,
    missing_left=BooleanType(),
    leaf_value=_DOUBLE,
    cover=_DOUBLE,
)
MODEL_CARD = _build_schema(
    features=ArrayType(_TEXT), category_levels=ArrayType(_TEXT), parameters=_TEXT
)

SCHEMAS_BY_TABLE = {
    "pgn_lines": PGN_LINES,
    "games": GAMES,
    "moves": MOVES,
    "mainline_moves": MAINLINE_MOVES,
    "rejects": REJECTS,
    "dump_ledger": DUMP_LEDGER,
    "features": FEATURES,
    "dim_player": DIM_PLAYER,
    "dim_opening": DIM_OPENING,
    "fact_game": FACT_GAME,
    "fact_moves": MOVES,
    "star_players": DIM_PLAYER,
    "star_openings": DIM_OPENING,
    "star_games": FACT_GAME,
    "load_outcomes": LOAD_OUTCOMES,
    "player_form": PLAYER_FORM,
    "pairings": PAIRINGS,
    "pairing_sheets": SHEET_LINES,
    "scored_games": SCORED_GAMES,
    "model_trees": MODEL_TREES,
    "model_card": MODEL_CARD,
}
