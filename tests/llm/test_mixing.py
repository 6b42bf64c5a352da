import math
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedforge.llm import mixing
from feedforge.llm.mixing import (
    OTHER_SOURCES,
    compute_temperature_weights,
    interleave,
    mix_sources,
    compute_period_slots,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    uses_python_workers,
    with_conflicting_columns,
)


def make_source_documents(spark, **counts):
    sources = Counter(counts).elements()
    return make_documents(
        spark,
        [(doc_id, "x" * 10, "aa", source) for doc_id, source in enumerate(sources)],
    )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
@settings(deadline=None, database=None)
def test_each_source_stays_within_one_block_of_target_share(weights):
    slots = compute_period_slots(weights)
    period = sum(weights)
    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(period)
    )
    for weight, source_slots in zip(weights, slots):
        for elapsed, served in enumerate(
            accumulate(slot in source_slots for slot in range(period)), 1
        ):
            assert abs(served * period - elapsed * weight) < period


def test_schedule_follows_earliest_deadline_first(spark):
    docs = make_source_documents(spark, a=400, b=90, c=300)
    weights = {"a": 14, "b": 4, "c": 2}
    scheduled = interleave(docs, weights, block_size=30)
    assert not uses_python_workers(scheduled) and scheduled.count() == 790
    pending_blocks = set(
        collect_sorted_tuples(scheduled, "deadline", "source", "release", "slot")
    )
    mixed = scheduled.filter("in_mixture")
    for (slot,) in sorted(set(collect_sorted_tuples(mixed, "slot"))):
        block = min(block for block in pending_blocks if block[2] <= slot)
        assert block[3] == slot < block[0]
        pending_blocks.remove(block)
    assert dict(mixed.groupBy("source").count().collect()) == {
        "a": 324,
        "b": 90,
        "c": 45,
    }
    assert collect_sorted_tuples(scheduled) == collect_sorted_tuples(
        interleave(docs.repartition(7), weights, block_size=30)
    )
    assert collect_sorted_tuples(scheduled) != collect_sorted_tuples(
        interleave(docs, weights, block_size=30, seed=1)
    )


def test_mixture_is_ordered_and_preserves_input_columns(spark):
    docs = with_conflicting_columns(
        make_source_documents(spark, a=50, b=10, unlisted=5)
    )
    mixed = mix_sources(docs, {"a": 2, "b": 1, "absent": 9}, block_size=10)
    assert mixed.columns == docs.columns
    assert "".join(row.source for row in mixed.collect()) == "aab" * 10 + "aa"


@pytest.mark.parametrize("scarce", ["b", OTHER_SOURCES])
def test_upsampled_source_is_reshuffled_each_epoch(spark, scarce):
    docs = make_source_documents(spark, a=200, b=20)
    weights = {"a": 2, scarce: 1}
    mixed = mix_sources(docs, weights, block_size=10, epochs={scarce: 3}).collect()
    assert "".join(row.source for row in mixed) == "aab" * 60 + "aa"
    assert len({row.doc_id for row in mixed if row.source == "a"}) == 122
    upsampled_ids = [row.doc_id for row in mixed if row.source == "b"]
    epochs = {tuple(upsampled_ids[start : start + 20]) for start in (0, 20, 40)}
    assert [sorted(epoch) for epoch in epochs] == [list(range(200, 220))] * 3


def test_temperature_weights_keep_small_sources_in_full(spark):
    docs = make_source_documents(spark, hot=1600, b=200, c=200, tiny=1)
    weights = compute_temperature_weights(docs)
    assert dict(weights.collect()) == {"hot": 8947, "b": 2000, "c": 2000, "tiny": 10}
    mixed_counts = dict(
        mix_sources(docs, weights, block_size=10).groupBy("source").count().collect()
    )
    assert mixed_counts == pytest.approx(
        {"hot": (1600 * 2001 / 4) ** 0.5, "b": 200, "c": 200, "tiny": 1}, rel=0.01
    )


def test_many_small_sources_are_kept_in_full_while_hot_source_is_downsampled(spark):
    small_counts = {f"s{n}": 3 for n in range(2000)}
    docs = make_source_documents(spark, hot=3000, **small_counts)
    mixed = mix_sources(docs, compute_temperature_weights(docs), block_size=10)
    mixed_counts = dict(mixed.groupBy("source").count().collect())
    assert mixed_counts.items() >= small_counts.items()
    # The mixture ends no later than the deadline of the small sources' fourth blocks.
    hot_target = (3000 * 9000 / 2001) ** 0.5
    assert hot_target <= mixed_counts["hot"] <= (hot_target + 1) * 4 / 3


@pytest.mark.parametrize("shuffled", [False, True])
def test_every_source_is_scheduled_by_its_own_weight(spark, monkeypatch, shuffled):
    if shuffled:
        for setting in (
            "BROADCAST_SOURCES",
            "BROADCAST_SLOTS",
            "RUNS_AT_ONCE",
            "RUN_SLOTS",
        ):
            monkeypatch.setattr(mixing, setting, 100)
    counts = Counter({"hot": 2000, None: 2} | {f"s{n}": 1 + n % 7 for n in range(1200)})
    rows = [
        (doc_id, "x" * 10, "aa", source)
        for doc_id, source in enumerate(counts.elements())
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    mean = counts.total() / len(counts)
    quotas = {
        source: math.ceil(min(n, (n * mean) ** 0.5)) for source, n in counts.items()
    }
    period, served = sum(quotas.values()), Counter()
    scheduled = interleave(docs, compute_temperature_weights(docs), block_size=10)
    assert not uses_python_workers(scheduled)
    for slot, row in enumerate(
        scheduled.filter("in_mixture").orderBy("slot").collect()
    ):
        quota = quotas[row.source]
        assert row.release <= row.slot == slot < row.deadline
        assert row.target_share == pytest.approx(quota / period)
        assert abs(served[row.source] * period - slot * quota) < period
        served[row.source] += 1
        assert abs(served[row.source] * period - (slot + 1) * quota) < period
    assert served >= Counter(quotas)


@given(
    st.lists(st.tuples(st.integers(1, 20), st.integers(1, 5)), min_size=1, max_size=6)
)
@settings(deadline=None, database=None)
def test_grouping_equal_weights_preserves_slot_assignment(quotas):
    weights = [quota for quota, count in quotas for _ in range(count)]
    slots = [[] for _ in weights]
    for first_source, length, _, slot in mixing.iter_period_runs(quotas):
        for offset in range(length):
            slots[first_source + offset].append(slot + offset)
    assert slots == compute_period_slots(weights)


def test_weights_dataframe_handles_epochs_and_absent_or_unlisted_sources(spark):
    weights = compute_temperature_weights(
        make_source_documents(spark, a=10, b=10, absent=10)
    )
    docs = make_source_documents(spark, a=30, b=10, unlisted=5)
    mixed = mix_sources(docs, weights, block_size=10, epochs={"b": 3})
    assert Counter(row.source for row in mixed.collect()) == {"a": 30, "b": 30}
    with pytest.raises(ValueError, match="epochs"):
        interleave(docs, weights, epochs={"unlisted": 2})


def test_handles_edge_case_rows_and_rejects_invalid_arguments(spark):
    rows = [
        (None, None, None, None),
        (1, ""),
        (1, ""),
        (2, "x" * 100_000),
        (3, "x", "aa", "off"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    scheduled = interleave(docs, {"web": 1, "off": 0, OTHER_SOURCES: 1}).collect()
    assert [row.doc_id for row in scheduled if row.slot is None] == [3]
    assert len({(row.slot, row.block_offset) for row in scheduled}) == 5
    assert mix_sources(
        docs.limit(0), compute_temperature_weights(docs.limit(0))
    ).isEmpty()
    with pytest.raises(ValueError):
        interleave(docs, {"web": -1})
    with pytest.raises(ValueError, match="epochs"):
        interleave(docs, {"web": 1}, epochs={"books": 2})
