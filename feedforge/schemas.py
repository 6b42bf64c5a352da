"""Column names and types of logs and training examples."""

USER_INFO_TYPE = (
    "STRUCT<user_id: BIGINT, country: STRING, province: STRING, user_level: INT, gender: INT,"
    " age: INT, has_profile_image: BOOLEAN>"
)
SONG_INFO_TYPE = (
    "STRUCT<song_id: BIGINT, artist_id: BIGINT, song_src: INT, song_genres: ARRAY<INT>>"
)
RECORDING_TYPE = (
    "STRUCT<media_type: INT, duration: BIGINT, grade: STRING, recall_level: INT,"
    f" song_info: {SONG_INFO_TYPE}>"
)
ITEM_INFO_TYPE = (
    "STRUCT<sm_id: BIGINT, language: STRING, user_id: BIGINT, report_num: BIGINT,"
    f" share_num: BIGINT, like_num: BIGINT, comment_num: BIGINT, recording: {RECORDING_TYPE}>"
)

ACTION_LOG = "action_log"
FEATURE_LOG = "feature_log"

PAIR_COLUMNS = ("user_id", "item_id")
SPLITS = ("train", "test")

# The 22 features, in the order they follow the label column in example files.
FEATURE_TYPES = {
    "user_id": "BIGINT",
    "user_country": "STRING",
    "user_province": "STRING",
    "user_level": "INT",
    "user_gender": "INT",
    "user_age": "INT",
    "has_profile": "STRING",
    "item_id": "BIGINT",
    "item_lang": "STRING",
    "pub_id": "BIGINT",
    "media_type": "INT",
    "grade": "STRING",
    "recall_level": "INT",
    "song_id": "BIGINT",
    "artist_id": "BIGINT",
    "song_src": "INT",
    "song_genres": "INT",
    "report_num": "BIGINT",
    "share_num": "BIGINT",
    "like_num": "BIGINT",
    "comment_num": "BIGINT",
    "duration": "BIGINT",
}
EXAMPLE_TYPES = {"label": "INT", **FEATURE_TYPES}

FEATURES = tuple(FEATURE_TYPES)
EXAMPLE_COLUMNS = tuple(EXAMPLE_TYPES)
EXAMPLE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EXAMPLE_TYPES.items()
)

_LOG_LINES_SCHEMA = "line_id BIGINT, log_hour TIMESTAMP_NTZ, line STRING"
TABLE_SCHEMAS = {
    ACTION_LOG: _LOG_LINES_SCHEMA,
    FEATURE_LOG: _LOG_LINES_SCHEMA,
    "interactions": (
        "user_id BIGINT, item_id BIGINT, action STRING, event_ts BIGINT, duration DOUBLE,"
        " play_time DOUBLE, log_hour TIMESTAMP_NTZ"
    ),
    "feature_snapshots": (
        "snapshot_id BIGINT, user_id BIGINT, item_id BIGINT, feature_ts BIGINT,"
        f" user_info {USER_INFO_TYPE}, item_info {ITEM_INFO_TYPE}, log_hour TIMESTAMP_NTZ"
    ),
    "examples": f"example_id BIGINT, split STRING, {EXAMPLE_SCHEMA}",
    "example_lines": "line_id BIGINT, split STRING, line STRING",
    "vocabularies": "feature STRING, terms ARRAY<STRING>",
    "model_embeddings": (
        "feature STRING, hash_bucket INT, linear_vector ARRAY<FLOAT>, network_vector ARRAY<FLOAT>"
    ),
    "model_linear": "slot BIGINT, weight FLOAT",
    "model_layers": "layer INT, unit INT, bias FLOAT, weights ARRAY<FLOAT>",
}


def is_string_column(column: str) -> bool:
    return EXAMPLE_TYPES[column] == "STRING"


def default_value_sql(column: str) -> str:
    """Return the SQL literal used to fill missing values in an example column."""
    return "''" if is_string_column(column) else "0"
