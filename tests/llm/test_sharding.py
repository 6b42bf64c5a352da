from collections import Counter

import pytest

from feedforge.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    find_reassigned_rows,
    write_shards,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    uses_python_workers,
    with_conflicting_columns,
)

SHARDS = make_shard_names(10)


def test_slot_counts_are_within_one_of_weighted_share():
    assert set(Counter(build_lookup_table(SHARDS, 1009)).values()) == {100, 101}
    assert Counter(build_lookup_table({"big": 3, "small": 1}, 401)) == {
        "big": 301,
        "small": 100,
    }


def test_lookup_table_is_order_independent_and_stable_on_shard_removal():
    before = build_lookup_table(SHARDS)
    after = build_lookup_table(SHARDS[:-1])
    assert before == build_lookup_table(SHARDS[::-1])
    unnecessary_moves = sum(
        old != new for old, new in zip(before, after) if old != SHARDS[-1]
    )
    assert unnecessary_moves < len(before) / 100


@pytest.mark.parametrize(
    "shards, size", [(SHARDS, 1000), ([], 7), (SHARDS, 7), ({"a": 0}, 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assign_shards_follows_lookup_table_without_python_workers_or_shuffle(spark):
    sharded = assign_shards(spark.range(20_000).toDF("doc_id"), SHARDS, table_size=1009)
    lookup_table = build_lookup_table(SHARDS, 1009)
    rows = sharded.collect()
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert all(
        1800 < size < 2200 for size in Counter(row.shard for row in rows).values()
    )
    assert not uses_python_workers(sharded)
    assert (
        "hashpartitioning"
        not in sharded._jdf.queryExecution().executedPlan().toString()
    )


def test_new_shard_receives_nearly_all_reassigned_rows(spark, output):
    sharded = assign_shards(spark.range(5000).toDF("doc_id"), SHARDS)
    moves_by_shard = Counter(
        row.shard for row in find_reassigned_rows(sharded, [*SHARDS, "new"]).collect()
    )
    assert (
        moves_by_shard["new"] > 0.9 * moves_by_shard.total()
        and moves_by_shard.total() < 600
    )
    write_shards(sharded, output)
    assert collect_sorted_tuples(spark.read.parquet(output)) == collect_sorted_tuples(
        sharded
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(None, None), (None, ""), (1, "a"), (1, "a")])
    )
    rows = assign_shards(docs, SHARDS, table_size=101).collect()
    assert len(rows) == 4 and len({(row.doc_id, row.shard) for row in rows}) == 2
    assert all(row.row == "mine" and row.slot in range(101) for row in rows)
    assert assign_shards(docs.limit(0), SHARDS, table_size=101).isEmpty()
