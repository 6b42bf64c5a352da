"""Builders for small, synthetic test inputs."""

import gzip
import json
import random
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from feedforge.features.layout import FeatureLayout, build_engagement_layout
from feedforge.model.architecture import Architecture
from feedforge.runtime import dataframe_from_rows
from feedforge.schemas import FEATURES, TABLE_SCHEMAS, is_string_column
from feedforge.sources import filesystem
from feedforge.sources.log_files import hourly_path

VOCABULARIES = {
    "user_country": ["NA", "FR", "it's ${odd}\\"],
    "user_province": ["North", "South"],
    "has_profile": ["True", "False"],
    "item_lang": ["en", "zh"],
    "grade": ["A", "B", "C"],
    "song_src": ["-1", "10", "2"],
}


def hour(number: int) -> datetime:
    """Return the time `number` hours after a base time near the end of a leap day."""
    return datetime(2024, 2, 29, 22) + timedelta(hours=number)


def table(spark, name: str, rows) -> DataFrame:
    return dataframe_from_rows(spark, rows, TABLE_SCHEMAS[name])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return sort_rows(map(tuple, selected_df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_action(
    user_id, item_id, action, timestamp, duration=100.0, played=0.0, at=0
) -> tuple:
    return user_id, item_id, action, timestamp, duration, played, hour(at)


def make_payloads(user_id, item_id, likes=None, valid=True) -> tuple[dict, dict]:
    recording = {"song_info": {} if valid else None}
    return {"user_id": user_id}, {
        "sm_id": item_id,
        "like_num": likes,
        "recording": recording,
    }


def make_snapshot(
    number, user_id, item_id, timestamp, valid=True, at=0, payload_user=None
) -> tuple:
    """Build a snapshot row. `number` is also its `like_num`, so examples can be traced back to it."""
    return (
        number,
        user_id,
        item_id,
        timestamp,
        *make_payloads(payload_user or user_id, item_id, number, valid),
        hour(at),
    )


def make_example(number, split="train", label=0, **features) -> tuple:
    values = {name: "" if is_string_column(name) else 0 for name in FEATURES} | features
    return number, split, label, *values.values()


def make_synthetic_examples(count: int, seed: int = 0) -> list[tuple]:
    """Generate examples whose label depends on the gender-song cross but on neither feature alone."""
    rng = random.Random(seed)
    rows = []
    for example_id in range(count):
        # These four song IDs map to four different buckets in the small layout.
        gender = rng.randrange(2)
        song_id = 2 + rng.randrange(4)
        label = int((gender == song_id % 2) != (rng.random() < 0.05))
        features = {
            "user_id": rng.randrange(40),
            "item_id": rng.randrange(40),
            "user_gender": gender,
            "song_id": song_id,
            "grade": rng.choice(["A", "B", "unlisted", None]),
            "user_level": rng.choice([1, 2, 99, None]),
            "like_num": rng.choice([0, 3, 40, -1, None]),
        }
        rows.append(
            make_example(
                example_id,
                "test" if example_id % 5 == 0 else "train",
                label,
                **features,
            )
        )
    return rows


def make_small_layout() -> FeatureLayout:
    full_layout = build_engagement_layout(VOCABULARIES)
    return replace(
        full_layout,
        crosses=[replace(cross, buckets=101) for cross in full_layout.crosses],
        embedded=[
            replace(feature, buckets=53, width=3) for feature in full_layout.embedded
        ],
    )


def make_small_architecture(sides: str = "joint") -> Architecture:
    return Architecture(make_small_layout().for_fresh_model(), sides, (16, 8))


def make_action_line(user_id, item_id, action, timestamp) -> str:
    record = {
        "user_id": user_id,
        "item_id": item_id,
        "action": action,
        "timestamp": timestamp,
    }
    return "INFO " + json.dumps(record | {"duration": 100, "play_time": 0})


def make_feature_line(user_id, item_id, timestamp, likes=None) -> str:
    user_info, item_info = make_payloads(user_id, item_id, likes)
    keys = {"UserID": user_id, "ItemID": item_id, "TimeStamp": timestamp}
    return json.dumps(keys | {"UserInfo": user_info, "ItemInfo": item_info})


def write_hourly_log(root, log_name: str, at: int, lines: list[str]) -> None:
    path = Path(root, hourly_path(log_name, hour(at)))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


@contextmanager
def stopped(after_versions: int = 0, once_published: bool = False):
    """Inject a failure into the enclosed job after it has published `after_versions` versions.

    The job fails with the next version's data written, just before that version is committed or,
    if `once_published` is set, just after.
    """
    original_create_text = filesystem.create_text
    commits = []

    def commit_or_fail(*args):
        if len(commits) < after_versions or once_published:
            original_create_text(*args)
        if len(commits) == after_versions:
            raise RuntimeError("stopped for the test")
        commits.append(args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(filesystem, "create_text", commit_or_fail)
        yield
