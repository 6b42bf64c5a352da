from pathlib import Path

import pytest

from feedforge.sources import filesystem, outputs
from feedforge.sources.outputs import OutputFolder, publish_table
from tests.builders import stopped, collect_sorted_tuples
from tests.measuring import shuffled_bytes, stages_run


def test_interrupted_publish_leaves_previous_version_readable(spark, output):
    publish_table(spark.range(1), output, "numbers")
    with stopped():
        publish_table(spark.range(2), output, "numbers")
    folder = OutputFolder(spark, output)
    assert collect_sorted_tuples(folder.current().read("numbers")) == [(0,)]

    assert publish_table(spark.range(3), output, "numbers").count() == 3
    assert folder.version(1).read("numbers").count() == 1
    stale_names = {Path(path).name for path in folder.stale_folders()}
    assert len(stale_names) == 2
    assert Path(folder.current().folders("numbers")[0]).name not in stale_names


def test_publish_preserves_existing_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("kept")
    publish_table(spark.range(1), str(tmp_path), "numbers")
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "kept"


def test_concurrent_publish_fails_on_second_commit(spark, output):
    with pytest.raises(FileExistsError), OutputFolder(spark, output).publish():
        publish_table(spark.range(1), output, "numbers")


def test_work_is_marked_finished_only_after_publish(spark, output):
    folder = OutputFolder(spark, output)
    with stopped(), folder.publish(finishes=["a/1"]):
        pass
    assert not folder.has_finished("a/1")
    for work_ids in (["b", "c"], ["d"]):
        with folder.publish(finishes=work_ids):
            pass
    assert list(filter(folder.has_finished, ["a/1", "b", "c", "d", "e"])) == [
        "b",
        "c",
        "d",
    ]
    with folder.publish(finishes=["a/1"]):
        pass
    assert folder.has_finished("a/1") and folder.current().notes == {
        "finishes": ["a/1"]
    }


def test_reading_unpublished_table_raises(spark, output):
    with pytest.raises(FileNotFoundError, match="numbers"):
        OutputFolder(spark, output).current().read("numbers")


def test_upsert_keeps_one_row_per_key_and_rewrites_only_affected_buckets(spark, output):
    def sum_amounts(df):
        return df.groupBy("id").sum("amount").toDF("id", "amount")

    folder = OutputFolder(spark, output)
    paths_by_version = []
    for row_count in (40, 3, 1, 0):
        with folder.publish() as draft:
            updates_df = spark.range(row_count).selectExpr("id", "1L AS amount")
            draft.upsert("totals", updates_df, ["id"], sum_amounts, buckets=4)
        paths_by_version.append(set(draft.folders("totals")))
    stored_df = spark.read.option("recursiveFileLookup", True).parquet(
        *paths_by_version[-1]
    )
    assert collect_sorted_tuples(stored_df) == [
        (0, 3),
        (1, 2),
        (2, 2),
        *((n, 1) for n in range(3, 40)),
    ]
    assert (
        len(paths_by_version[1] & paths_by_version[2]) == 3
        and paths_by_version[2] == paths_by_version[3]
    )


def test_append_keeps_part_list_bounded(spark, output, monkeypatch):
    monkeypatch.setattr(outputs, "PARTS_PER_LIST", 2)
    folder = OutputFolder(spark, output)
    for number in range(1, 8):
        with folder.publish() as draft:
            draft.append("numbers", spark.range(number, number + 1, numPartitions=1))
        assert (
            folder.current().number == number
            and len(draft.tables["numbers"]["parts"]) <= 2
        )
    assert collect_sorted_tuples(folder.current().read("numbers")) == [
        (n,) for n in range(1, 8)
    ]
    assert folder.stale_folders() == []


def publish_text(spark, root, text):
    with OutputFolder(spark, root).publish() as draft:
        draft.replace(
            "lines", spark.range(1).selectExpr(f"'{text}' AS line"), as_text=True
        )


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_text_publish_recovers_from_failure_at_any_rename(
    spark, output, monkeypatch, renames
):
    def rename_or_fail(*args):
        if not next(allowed_renames, False):
            raise RuntimeError("stopped")
        original_rename(*args)

    publish_text(spark, output, "first")
    original_rename = filesystem.rename
    allowed_renames = iter([True] * renames)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(filesystem, "rename", rename_or_fail)
        publish_text(spark, output, "second")
    folder = OutputFolder(spark, output)
    (current_text,) = spark.read.text(folder.current().folders("lines")).first()
    assert current_text == ("second" if renames else "first")
    publish_text(spark, output, "third")
    assert collect_sorted_tuples(spark.read.text(f"{output}/lines")) == [("third",)]
    assert collect_sorted_tuples(
        spark.read.text(folder.version(1).folders("lines"))
    ) == [("first",)]


def test_unmanaged_directory_at_fixed_path_is_not_overwritten(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    with pytest.raises(FileExistsError, match="not written by this job"):
        publish_text(spark, str(tmp_path), "text")
    assert OutputFolder(spark, str(tmp_path)).current().number == 0


def test_replaces_only_written_and_explicitly_listed_partitions(spark, output):
    folder = OutputFolder(spark, output)
    for edition, row_count, partitions_to_replace in [
        ("old", 3, []),
        ("new", 1, ["0", "1"]),
    ]:
        df = spark.range(row_count).selectExpr("id", f"'{edition}' AS edition")
        with folder.publish() as draft:
            draft.replace_partitions("rows", df, "id", ["id"], partitions_to_replace)
    assert collect_sorted_tuples(folder.current().read("rows")) == [
        (0, "new"),
        (2, "old"),
    ]


def test_extend_appends_to_partitions_without_shuffling_rows(spark, output):
    df = spark.range(30_000).selectExpr("id", "xxhash64(id) AS payload")
    partition_expr = "id % 3 AS third"
    folder = OutputFolder(spark, output)
    with folder.publish() as first_draft:
        assert (
            shuffled_bytes(
                spark, lambda: first_draft.extend("rows", df, partition_expr)
            )
            < 5_000
        )
    with folder.publish() as second_draft:
        assert second_draft.extend("rows", df.filter("id = 4"), partition_expr) == ["1"]
    assert second_draft.folders("rows", ["0", "2"]) == first_draft.folders(
        "rows", ["0", "2"]
    )
    assert second_draft.read("rows").count() == 30_001


def test_extend_scans_once_and_handles_duplicates_nulls_and_empty_input(spark, output):
    df = spark.range(900).selectExpr("id", "nullif(id % 2, 0) AS payload")
    partition_expr = "id % 3 AS third"
    folder = OutputFolder(spark, output)
    with folder.publish() as first_draft, stages_run(spark) as stages:
        assert first_draft.extend("rows", df, partition_expr) == ["0", "1", "2"]
    assert sum(stage.rows_read for stage in stages) == 900
    with folder.publish() as second_draft:
        assert second_draft.extend("rows", df.filter("id < 0"), partition_expr) == []
        assert second_draft.extend("rows", df, partition_expr) == ["0", "1", "2"]
    assert collect_sorted_tuples(
        second_draft.read("rows"), *df.columns
    ) == collect_sorted_tuples(df.union(df))
    assert collect_sorted_tuples(
        first_draft.read("rows"), *df.columns
    ) == collect_sorted_tuples(df)
