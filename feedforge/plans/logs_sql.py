"""DuckDB reference queries for `plans.logs`."""

from functools import reduce

# DuckDB rejects trailing text after a JSON value, so first extract the balanced object by regex.
_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_JSON_OBJECT_PATTERN = reduce(
    lambda inner, _: rf'\{{(?:[^{{}}"]|{_JSON_STRING_PATTERN}|{inner})*\}}',
    range(6),
    _JSON_STRING_PATTERN,
)
_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def _parse_bigint_sql(key: str) -> str:
    value_sql = f"(doc ->> '{key}')"
    integer_part_sql = f"split_part({value_sql}, '.', 1)"
    return f"IF(regexp_full_match({value_sql}, '{_DECIMAL_PATTERN}'), try_cast({integer_part_sql} AS BIGINT), NULL)"


def _parse_double_sql(key: str) -> str:
    value_sql = f"(doc ->> '{key}')"
    return f"IF(regexp_full_match({value_sql}, '{_DECIMAL_PATTERN}'), try_cast({value_sql} AS DOUBLE), NULL)"


def _parse_log_sql(
    log_table: str, columns_by_json_key: dict[str, tuple[str, str]], time: str
) -> str:
    return f"""
    SELECT * EXCLUDE (doc), CASE
        WHEN NOT contains(line, '{{') THEN 'no_object'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN NOT list_has_all(json_keys(doc), {list(columns_by_json_key)}) THEN 'missing_key'
        WHEN user_id IS NULL OR item_id IS NULL OR {time} IS NULL THEN 'bad_number'
    END AS reason
    FROM (
        SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in columns_by_json_key.values())}
        FROM (
            SELECT *, try_cast(regexp_extract(line, '^[^{{]*({_JSON_OBJECT_PATTERN})', 1) AS JSON) AS doc
            FROM {log_table}))"""


def _json_struct_sql(path: str, **fields: str) -> str:
    """Build SQL that parses the JSON object at `path` into a struct.

    Each value in `fields` is either a SQL type or the expression for a nested struct.
    """
    field_exprs = (
        (
            f"{name}: {type_or_expr}"
            if type_or_expr.startswith("IF(")
            else f"{name}: try_cast(doc ->> '{path}.{name}' AS {type_or_expr})"
        )
        for name, type_or_expr in fields.items()
    )
    return (
        f"IF(json_type(doc, '{path}') = 'OBJECT', {{{', '.join(field_exprs)}}}, NULL)"
    )


_USER_INFO = _json_struct_sql(
    "$.UserInfo",
    user_id="BIGINT",
    country="TEXT",
    province="TEXT",
    user_level="INT",
    gender="INT",
    age="INT",
    has_profile_image="BOOLEAN",
)
_ITEM_INFO = _json_struct_sql(
    "$.ItemInfo",
    sm_id="BIGINT",
    language="TEXT",
    user_id="BIGINT",
    report_num="BIGINT",
    share_num="BIGINT",
    like_num="BIGINT",
    comment_num="BIGINT",
    recording=_json_struct_sql(
        "$.ItemInfo.recording",
        media_type="INT",
        duration="BIGINT",
        grade="TEXT",
        recall_level="INT",
        song_info=_json_struct_sql(
            "$.ItemInfo.recording.song_info",
            song_id="BIGINT",
            artist_id="BIGINT",
            song_src="INT",
            song_genres="INT[]",
        ),
    ),
)

PARSED_ACTION_LINES = _parse_log_sql(
    "action_log",
    {
        "user_id": ("user_id", _parse_bigint_sql("user_id")),
        "item_id": ("item_id", _parse_bigint_sql("item_id")),
        "action": ("action", "doc ->> 'action'"),
        "timestamp": ("event_ts", _parse_bigint_sql("timestamp")),
        "duration": ("duration", _parse_double_sql("duration")),
        "play_time": ("play_time", _parse_double_sql("play_time")),
    },
    time="event_ts",
)
PARSED_FEATURE_LINES = _parse_log_sql(
    "feature_log",
    {
        "UserID": ("user_id", _parse_bigint_sql("UserID")),
        "ItemID": ("item_id", _parse_bigint_sql("ItemID")),
        "TimeStamp": ("feature_ts", _parse_bigint_sql("TimeStamp")),
        "UserInfo": ("user_info", _USER_INFO),
        "ItemInfo": ("item_info", _ITEM_INFO),
    },
    time="feature_ts",
)
LINE_VALIDATION_RESULTS = f"""
SELECT 'action_log' AS log_name, line_id, log_hour, line, reason FROM ({PARSED_ACTION_LINES})
UNION ALL
SELECT 'feature_log', line_id, log_hour, line, reason FROM ({PARSED_FEATURE_LINES})
"""

_ACCEPTED_LINES_TEMPLATE = (
    "SELECT * EXCLUDE (line, reason) FROM ({}) WHERE reason IS NULL"
)
ACCEPTED_ACTIONS = _ACCEPTED_LINES_TEMPLATE.format(PARSED_ACTION_LINES)
ACCEPTED_FEATURES = _ACCEPTED_LINES_TEMPLATE.format(PARSED_FEATURE_LINES)
REJECTED_LINES = f"SELECT * FROM ({LINE_VALIDATION_RESULTS}) WHERE reason IS NOT NULL"

SNAPSHOT_DEFECTS_BY_HOUR = """
SELECT log_hour, count(*) AS snapshots,
    count(*) FILTER (user_id IS NULL OR item_id IS NULL OR feature_ts IS NULL) AS no_key,
    count(*) FILTER (recording IS NULL) AS no_recording,
    count(*) FILTER (recording IS NOT NULL AND recording.song_info IS NULL) AS no_song_info,
    count(*) FILTER (own_user IS NULL OR own_item IS NULL) AS no_payload_id,
    count(*) FILTER (own_user <> user_id OR own_item <> item_id) AS id_mismatch,
    count(recording.song_info) FILTER (own_user IS NOT NULL AND own_item IS NOT NULL) AS valid
FROM (
    SELECT *, item_info.recording AS recording, nullif(user_info.user_id, 0) AS own_user,
        nullif(item_info.sm_id, 0) AS own_item
    FROM feature_snapshots)
GROUP BY log_hour
"""

LOG_LATENESS = """
WITH timed AS (
    SELECT 'interactions' AS log_name, log_hour, event_ts AS seconds FROM interactions
    UNION ALL
    SELECT 'feature_snapshots', log_hour, feature_ts FROM feature_snapshots
), counted AS (
    SELECT log_name,
        least(greatest(epoch(log_hour) / 3600 - floor(seconds / 3600), -1), 25)::INT AS hours_late,
        count(*) AS row_count
    FROM timed WHERE seconds IS NOT NULL GROUP BY ALL
)
SELECT *, sum(row_count) OVER (PARTITION BY log_name ORDER BY hours_late)
    / sum(row_count) OVER (PARTITION BY log_name) AS cumulative_share
FROM counted
"""
