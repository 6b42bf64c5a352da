"""Validate nested feature snapshots and flatten them into the 22 model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.schemas import PAIR_COLUMNS

# Flattened rows take user_id and item_id from the payload, so the top-level columns are aliased.
PAIR_ALIASES = ("user_id AS pair_user_id", "item_id AS pair_item_id")

RECORDING_PATH = "item_info.recording"
SONG_INFO_PATH = f"{RECORDING_PATH}.song_info"
NO_GENRE = 36

# Conditions that make a snapshot invalid, in the order in which defects are reported.
DEFECT_CONDITIONS = {
    "no_recording": f"{RECORDING_PATH} IS NULL",
    "no_song_info": f"{RECORDING_PATH} IS NOT NULL AND {SONG_INFO_PATH} IS NULL",
    "no_user_id": "coalesce(user_info.user_id, 0) = 0",
    "no_item_id": "coalesce(item_info.sm_id, 0) = 0",
}
FIRST_DEFECT_SQL = (
    "CASE "
    + " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in DEFECT_CONDITIONS.items()
    )
    + " END"
)
IS_VALID = "NOT (" + " OR ".join(DEFECT_CONDITIONS.values()) + ")"

# Source field and default value for each feature. An unknown publisher stays null.
FEATURE_EXPRESSIONS = {
    "user_id": "user_info.user_id",
    "user_country": "coalesce(user_info.country, '')",
    "user_province": "coalesce(user_info.province, '')",
    "user_level": "coalesce(user_info.user_level, 0)",
    "user_gender": "coalesce(user_info.gender, 0)",
    "user_age": "coalesce(user_info.age, 0)",
    "has_profile": "IF(user_info.has_profile_image, 'True', 'False')",
    "item_id": "item_info.sm_id",
    "item_lang": "coalesce(substring_index(item_info.language, '-', 1), '')",
    "pub_id": "item_info.user_id",
    "media_type": f"coalesce({RECORDING_PATH}.media_type, 0)",
    "grade": f"coalesce({RECORDING_PATH}.grade, '')",
    "recall_level": f"coalesce({RECORDING_PATH}.recall_level, 0)",
    "song_id": f"coalesce({SONG_INFO_PATH}.song_id, 0)",
    "artist_id": f"coalesce({SONG_INFO_PATH}.artist_id, 0)",
    "song_src": f"coalesce({SONG_INFO_PATH}.song_src, 0)",
    "song_genres": f"coalesce(get({SONG_INFO_PATH}.song_genres, 0), {NO_GENRE})",
    "report_num": "coalesce(item_info.report_num, 0)",
    "share_num": "coalesce(item_info.share_num, 0)",
    "like_num": "coalesce(item_info.like_num, 0)",
    "comment_num": "coalesce(item_info.comment_num, 0)",
    "duration": f"coalesce({RECORDING_PATH}.duration, 0)",
}


def flatten(snapshots_df: DataFrame, *leading_exprs: str) -> DataFrame:
    """Select `leading_exprs` followed by the flattened features from each valid snapshot.

    `user_id` and `item_id` come from the payload and may differ from the top-level columns.
    """
    feature_exprs = [f"{expr} AS {name}" for name, expr in FEATURE_EXPRESSIONS.items()]
    return snapshots_df.filter(IS_VALID).selectExpr(*leading_exprs, *feature_exprs)


def drop_null_keys(snapshots_df: DataFrame) -> DataFrame:
    """Drop snapshots that cannot be joined because the user ID, item ID or timestamp is null."""
    return snapshots_df.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND feature_ts IS NOT NULL"
    )


def get_latest_per_key(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    tie_break: str = "snapshot_id",
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by `feature_ts`, with `totals` columns summed over the key."""
    value_columns_sql = ", ".join(
        name for name in snapshots_df.columns if name not in (*keys, *totals)
    )
    latest_expr = F.expr(
        f"max_by(struct({value_columns_sql}), struct(feature_ts, {tie_break})) AS latest"
    )
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in totals]
    return (
        snapshots_df.groupBy(*keys)
        .agg(latest_expr, *sum_exprs)
        .select(*keys, "latest.*", *totals)
    )


def get_latest_features(snapshots_df: DataFrame) -> DataFrame:
    """Return the features of the latest snapshot for each user-item pair.

    If that snapshot is invalid, the pair is dropped rather than falling back to an older one.
    """
    latest_df = get_latest_per_key(
        drop_null_keys(snapshots_df).drop("log_hour"), PAIR_COLUMNS
    )
    return flatten(latest_df, *PAIR_ALIASES, "snapshot_id", "feature_ts")
