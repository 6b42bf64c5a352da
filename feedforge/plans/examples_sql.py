"""DuckDB reference queries for `plans.examples`."""

from feedforge.schemas import EXAMPLE_COLUMNS, EXAMPLE_TYPES, is_string_column

IS_VALID = """(item_info.recording.song_info IS NOT NULL
    AND coalesce(user_info.user_id, 0) <> 0 AND coalesce(item_info.sm_id, 0) <> 0)"""

FLAT_FEATURES = """
    user_info.user_id AS user_id,
    coalesce(user_info.country, '') AS user_country,
    coalesce(user_info.province, '') AS user_province,
    coalesce(user_info.user_level, 0) AS user_level,
    coalesce(user_info.gender, 0) AS user_gender,
    coalesce(user_info.age, 0) AS user_age,
    IF(user_info.has_profile_image, 'True', 'False') AS has_profile,
    item_info.sm_id AS item_id,
    split_part(coalesce(item_info.language, ''), '-', 1) AS item_lang,
    item_info.user_id AS pub_id,
    coalesce(item_info.recording.media_type, 0) AS media_type,
    coalesce(item_info.recording.grade, '') AS grade,
    coalesce(item_info.recording.recall_level, 0) AS recall_level,
    coalesce(item_info.recording.song_info.song_id, 0) AS song_id,
    coalesce(item_info.recording.song_info.artist_id, 0) AS artist_id,
    coalesce(item_info.recording.song_info.song_src, 0) AS song_src,
    coalesce(item_info.recording.song_info.song_genres[1], 36) AS song_genres,
    coalesce(item_info.report_num, 0) AS report_num,
    coalesce(item_info.share_num, 0) AS share_num,
    coalesce(item_info.like_num, 0) AS like_num,
    coalesce(item_info.comment_num, 0) AS comment_num,
    coalesce(item_info.recording.duration, 0) AS duration
"""

_TEST_HOUR = "TIMESTAMP '2024-02-21 14:00:00'"


def labelled(actions_table: str = "interactions") -> str:
    return f"""
    SELECT *, IF(action IN ('show', 'unwanted') OR play_ratio < 0.1::DOUBLE, 0, 1) AS label
    FROM (
        SELECT *, IF(action = 'duration', play_time / nullif(duration, 0), NULL) AS play_ratio
        FROM {actions_table})
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL
        AND action IS DISTINCT FROM 'click'
        AND (action IS DISTINCT FROM 'duration' OR play_ratio IS NOT NULL)"""


def winners_sql(labelled_query: str, extra_keys: str = "") -> str:
    """Build a query that selects the highest-priority labelled action for each pair.

    `extra_keys` lists additional partition keys, each followed by a comma.
    """
    return f"""
    SELECT * FROM ({labelled_query})
    QUALIFY row_number() OVER (
        PARTITION BY {extra_keys} user_id, item_id
        ORDER BY label DESC, action IS NOT DISTINCT FROM 'duration', event_ts DESC,
            action NULLS FIRST) = 1"""


def asof_join_sql(
    winners_query: str,
    extra_keys: str = "",
    snapshot_filter: str = "true",
    snapshots_table: str = "feature_snapshots",
) -> str:
    """Build a left as-of join from each winning action `w` to its latest earlier snapshot `s`."""
    return f"""
    SELECT w.*, s.snapshot_id, s.feature_ts, s.user_info, s.item_info
    FROM ({winners_query}) w LEFT JOIN {snapshots_table} s
        ON s.user_id = w.user_id AND s.item_id = w.item_id AND s.feature_ts < w.event_ts
        AND {snapshot_filter}
    QUALIFY row_number() OVER (
        PARTITION BY {extra_keys} w.user_id, w.item_id
        ORDER BY s.feature_ts DESC, s.snapshot_id DESC) = 1"""


def hourly_runs_ctes(
    first_hour: str,
    last_hour: str,
    actions_table: str = "interactions",
    snapshots_table: str = "feature_snapshots",
) -> str:
    """Build a CTE for each pipeline stage, covering test hours `first_hour` through `last_hour`."""
    extra_keys = "tested, split,"
    snapshot_filter = "s.log_hour BETWEEN tested - INTERVAL 24 HOUR AND tested"
    return f"""
    WITH windows AS (
        SELECT tested, unnest(['train', 'test']) AS split,
            unnest([tested - INTERVAL 24 HOUR, tested]) AS since,
            unnest([tested - INTERVAL 1 HOUR, tested]) AS until
        FROM generate_series({first_hour}, {last_hour}, INTERVAL 1 HOUR) hours(tested)
    ), windowed AS (
        SELECT * FROM windows JOIN {actions_table} ON log_hour BETWEEN since AND until
    ), labelled AS ({labelled('windowed')}
    ), matched AS ({asof_join_sql(winners_sql('FROM labelled', extra_keys), extra_keys, snapshot_filter, snapshots_table)}
    ), sets AS (
        SELECT * FROM (
            SELECT tested, split, m.user_id AS pair_user, m.item_id AS pair_item, snapshot_id,
                label, {FLAT_FEATURES}
            FROM matched m WHERE {IS_VALID})
        QUALIFY split = 'test' OR max(label) OVER (PARTITION BY tested, split, user_id) = 1
    )"""


LABELLED_ACTIONS = f"""
SELECT user_id || '|' || item_id AS pair_key, user_id, item_id, action, event_ts, play_ratio, label
FROM ({labelled()})
"""

WINNING_ACTIONS = (
    f"SELECT user_id, item_id, label, event_ts, action FROM ({winners_sql(labelled())})"
)

FLAT_SNAPSHOTS = (
    f"SELECT snapshot_id, {FLAT_FEATURES} FROM feature_snapshots WHERE {IS_VALID}"
)

LATEST_FEATURES = f"""
SELECT s.user_id AS pair_user_id, s.item_id AS pair_item_id, snapshot_id, feature_ts,
    {FLAT_FEATURES}
FROM (
    SELECT * FROM feature_snapshots
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND feature_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY feature_ts DESC, snapshot_id DESC) = 1) s
WHERE {IS_VALID}
"""

WINNERS_WITH_SNAPSHOTS = f"""
SELECT user_id, item_id, label, event_ts, snapshot_id, feature_ts
FROM ({asof_join_sql(WINNING_ACTIONS)}) WHERE snapshot_id IS NOT NULL
"""

ACTIONS_WITH_SNAPSHOTS = """
SELECT a.user_id, a.item_id, action, event_ts, snapshot_id, feature_ts,
    user_info.user_level AS user_level, item_info.like_num AS like_num
FROM interactions a ASOF JOIN (
    SELECT * FROM feature_snapshots WHERE feature_ts IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY user_id, item_id, feature_ts)
) s ON a.user_id = s.user_id AND a.item_id = s.item_id AND event_ts > feature_ts
"""

EXAMPLES_OF_ENGAGED_USERS = """
SELECT example_id, split, user_id, item_id, label,
    count(*) FILTER (split = 'train' AND label = 1) OVER (PARTITION BY user_id) AS train_positives
FROM examples
QUALIFY split <> 'train' OR train_positives > 0
"""

TRAIN_AND_TEST_SETS = f"""{hourly_runs_ctes(_TEST_HOUR, _TEST_HOUR)}
SELECT split, pair_user || '|' || pair_item AS pair_key, {', '.join(EXAMPLE_COLUMNS)} FROM sets
"""

BACKFILLED_SET_SIZES = f"""
{hourly_runs_ctes("TIMESTAMP '2024-02-21 00:00:00'", "TIMESTAMP '2024-02-21 23:00:00'")}
SELECT strftime(tested, '%Y%m%d%H') AS test_hour, split, count(label) AS examples,
    count(*) FILTER (label = 1) AS positives, count(DISTINCT user_id) AS users,
    max(snapshot_id) AS last_snapshot_id
FROM windows LEFT JOIN sets USING (tested, split) GROUP BY ALL
"""

TRAIN_SET_CHANGES = f"""{hourly_runs_ctes(f'{_TEST_HOUR} - INTERVAL 1 HOUR', _TEST_HOUR)}
SELECT pair_user AS user_id, pair_item AS item_id,
    CASE WHEN o.label IS NULL THEN 'insert' WHEN n.label IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    o.label AS old_label, o.snapshot_id AS old_snapshot_id,
    n.label AS new_label, n.snapshot_id AS new_snapshot_id
FROM (FROM sets WHERE split = 'train' AND tested < {_TEST_HOUR}) o
FULL JOIN (FROM sets WHERE split = 'train' AND tested = {_TEST_HOUR}) n USING (pair_user, pair_item)
WHERE o.label IS DISTINCT FROM n.label OR o.snapshot_id IS DISTINCT FROM n.snapshot_id
"""


def _format_csv_field_sql(name: str) -> str:
    quoted_sql = f"""'"' || replace({name}, '"', '""') || '"'"""
    escaped_sql = rf"""IF(regexp_matches({name}, '[,"\r\n]'), {quoted_sql}, {name})"""
    return f"coalesce({escaped_sql if is_string_column(name) else f'{name}::TEXT'}, '')"


def _parse_csv_field_sql(position: int, name: str) -> str:
    field_sql = f"fields[{position}]"
    digits_sql = f"IF(regexp_full_match({field_sql}, '[+-]?[0-9]+'), {field_sql}, NULL)"
    number_sql = (
        f"IF({field_sql} = '', 0, try_cast({digits_sql} AS {EXAMPLE_TYPES[name]}))"
    )
    return f"{field_sql if is_string_column(name) else number_sql} AS {name}"


EXAMPLE_CSV_LINES = f"""
SELECT example_id, split, concat_ws(',', {', '.join(map(_format_csv_field_sql, EXAMPLE_COLUMNS))}) AS line
FROM examples
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
EXAMPLES_FROM_CSV = f"""
SELECT * FROM (
    SELECT line_id, split, {', '.join(_parse_csv_field_sql(*column) for column in enumerate(EXAMPLE_COLUMNS, 1))}
    FROM (
        SELECT *, [IF(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS fields
        FROM example_lines WHERE regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN}){{23}}')))
WHERE COLUMNS(*) IS NOT NULL AND label IN (0, 1)
"""

EXAMPLE_FUNNEL = f"""{hourly_runs_ctes(_TEST_HOUR, _TEST_HOUR)}
SELECT split,
    (SELECT count(*) FROM windowed WHERE split = w.split) AS action_rows,
    (SELECT count(*) FROM labelled WHERE split = w.split) AS labelled_rows,
    (SELECT count(*) FROM matched WHERE split = w.split) AS pairs,
    (SELECT count(snapshot_id) FROM matched WHERE split = w.split) AS matched_pairs,
    (SELECT count(*) FROM matched WHERE split = w.split AND {IS_VALID}) AS valid_pairs,
    (SELECT count(*) FROM sets WHERE split = w.split) AS examples,
    (SELECT count(*) FROM sets WHERE split = w.split AND label = 1) AS positives
FROM windows w
"""

LOST_PAIRS = f"""
SELECT user_id, item_id, label, event_ts, CASE
        WHEN logged IS NULL THEN 'no_snapshot'
        WHEN snapshot_id IS NULL THEN 'no_earlier_snapshot'
        WHEN item_info.recording IS NULL THEN 'no_recording'
        WHEN item_info.recording.song_info IS NULL THEN 'no_song_info'
        WHEN coalesce(user_info.user_id, 0) = 0 THEN 'no_user_id'
        WHEN coalesce(item_info.sm_id, 0) = 0 THEN 'no_item_id'
    END AS reason, snapshot_id
FROM ({asof_join_sql(WINNING_ACTIONS)})
LEFT JOIN (SELECT user_id, item_id, max(feature_ts) AS logged FROM feature_snapshots GROUP BY ALL)
    USING (user_id, item_id)
WHERE reason IS NOT NULL
"""

SNAPSHOT_STALENESS = f"""
WITH bands AS (SELECT unnest([0, 10, 60, 600, 3600, 21600, 86400]) AS min_age_seconds)
SELECT min_age_seconds, count(label) AS pairs, count(*) FILTER (label = 1) AS positives
FROM bands LEFT JOIN (
    FROM (SELECT label, event_ts::HUGEINT - feature_ts AS age FROM ({WINNERS_WITH_SNAPSHOTS}))
    ASOF JOIN bands ON age >= min_age_seconds) USING (min_age_seconds)
GROUP BY min_age_seconds
"""

HINDSIGHT_LEAKAGE = f"""
SELECT label, count(*) AS pairs, count(gain) AS leaky_pairs, avg(gain) AS mean_like_gain
FROM (
    SELECT label, (
        SELECT coalesce(s.item_info.like_num, 0)::DOUBLE FROM feature_snapshots s
        WHERE s.user_id = m.user_id AND s.item_id = m.item_id AND s.feature_ts >= m.event_ts
        ORDER BY s.feature_ts DESC, s.snapshot_id DESC LIMIT 1
    ) - coalesce(m.item_info.like_num, 0) AS gain
    FROM ({asof_join_sql(WINNING_ACTIONS)}) m WHERE snapshot_id IS NOT NULL)
GROUP BY label
"""

_WINNERS_BY_LOOKBACK = f"""
SELECT *, unnest([0, 1, 2, 4, 8, 12]) AS extra_hours
FROM ({winners_sql("FROM labelled WHERE split = 'train'")})"""
_WITHIN_LOOKBACK = "s.log_hour BETWEEN tested - to_hours(24 + extra_hours) AND tested"
SNAPSHOT_LOOKBACK_SWEEP = f"""{hourly_runs_ctes(_TEST_HOUR, _TEST_HOUR)}
SELECT extra_hours, count(label) AS pairs, count(snapshot_id) AS matched_pairs,
    count(*) FILTER ({IS_VALID}) AS valid_pairs,
    count(*) FILTER ({IS_VALID} AND label = 1) AS positives
FROM (SELECT unnest([0, 1, 2, 4, 8, 12]) AS extra_hours)
LEFT JOIN ({asof_join_sql(_WINNERS_BY_LOOKBACK, 'extra_hours,', _WITHIN_LOOKBACK)}) USING (extra_hours)
GROUP BY extra_hours
"""

COMPLETION_THRESHOLD_SWEEP = f"""
SELECT threshold_pct, count(pair_key) AS labelled_rows,
    count(pair_key) FILTER (positive) AS positive_rows, count(DISTINCT pair_key) AS pairs,
    count(DISTINCT pair_key) FILTER (positive) AS positive_pairs,
    count(DISTINCT user_id) FILTER (positive) AS positive_users
FROM (
    SELECT *, (action IN ('show', 'unwanted') OR play_ratio < threshold_pct / 100) IS NOT TRUE
        AS positive
    FROM (SELECT unnest([5, 10, 20, 30, 50]) AS threshold_pct)
    LEFT JOIN ({LABELLED_ACTIONS}) ON true)
GROUP BY threshold_pct
"""

LATE_LABEL_FLIPS = f"""
WITH labelled AS ({labelled()})
SELECT user_id, item_id, min(event_ts) AS first_positive_ts, min(log_hour) AS first_positive_hour,
    min(event_ts) < epoch({_TEST_HOUR}) AS arrived_late
FROM labelled SEMI JOIN (
    SELECT user_id, item_id FROM labelled
    WHERE log_hour >= {_TEST_HOUR} - INTERVAL 24 HOUR AND log_hour < {_TEST_HOUR}
    GROUP BY ALL HAVING max(label) = 0) USING (user_id, item_id)
WHERE label = 1 AND log_hour >= {_TEST_HOUR}
GROUP BY user_id, item_id
"""
