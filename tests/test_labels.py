from feedforge.operators.labels import (
    LabelRule,
    label_actions,
    select_winners,
    select_winners_by_window,
)
from tests.builders import make_action, hour, table, collect_sorted_tuples


def labelled(spark, rows, *rule):
    return label_actions(table(spark, "interactions", rows), *rule)


def test_each_action_type_is_labelled_or_dropped(spark):
    cases = [
        ("show", 200.0, 200.0, 0),
        ("unwanted", 200.0, 200.0, 0),
        ("click", 200.0, 200.0, None),
        ("like", 0.0, None, 1),
        (None, 200.0, 0.0, 1),
        ("Show", 200.0, 0.0, 1),
        ("click ", 200.0, 0.0, 1),
        ("", 200.0, 0.0, 1),
        ("duration", 200.0, 19.0, 0),
        ("duration", 200.0, 20.0, 1),
        ("duration", 200.0, 500.0, 1),
        ("duration", 200.0, -1.0, 0),
        ("duration", 0.0, 5.0, None),
        ("duration", None, 5.0, None),
        ("duration", 200.0, None, None),
    ]
    rows = [
        make_action(1, n, action, 10, length, played)
        for n, (action, length, played, _) in enumerate(cases)
    ]
    labels_by_item = dict(
        collect_sorted_tuples(labelled(spark, rows), "item_id", "label")
    )
    assert [labels_by_item.get(n) for n in range(len(cases))] == [
        case[-1] for case in cases
    ]


def test_drops_null_keys_and_timestamps_but_keeps_zero_ids(spark):
    keys = [(None, 1, 5), (1, None, 5), (1, 1, None), (0, 0, 0)]
    rows = [make_action(user, item, "like", event_ts) for user, item, event_ts in keys]
    assert collect_sorted_tuples(labelled(spark, rows), "user_id", "item_id") == [
        (0, 0)
    ]


def test_applies_custom_label_rule(spark):
    rule = LabelRule(negative_actions=["won't"], ignored_actions=[], completion=0.5)
    rows = [
        make_action(1, 1, action, 5, played=40.0)
        for action in ("won't", "click", "duration")
    ]
    expected = [("click", 1), ("duration", 0), ("won't", 0)]
    assert (
        collect_sorted_tuples(labelled(spark, rows, rule), "action", "label")
        == expected
    )


def test_selects_highest_priority_action_per_pair(spark):
    cases = [
        (("like", 20, 0.0), ("show", 40, 0.0)),
        (("share", 40, 0.0), ("like", 20, 0.0)),
        (("like", 20, 0.0), ("duration", 40, 90.0)),
        (("show", 20, 0.0), ("duration", 40, 1.0)),
        (("duration", 20, 90.0), ("show", 40, 0.0)),
        (("duration", 40, 90.0), ("duration", 20, 90.0)),
        (("like", 20, 0.0), ("share", 20, 0.0)),
        ((None, 20, 0.0), ("", 20, 0.0)),
        (("like", 0, 0.0), ("like", -(2**63), 0.0)),
    ]
    rows = [
        make_action(1, item, action, event_ts, played=played)
        for item, candidates in enumerate(cases)
        for action, event_ts, played in candidates
    ]
    expected = [(item, *winner[:2]) for item, (winner, _) in enumerate(cases)]
    for input_rows in (rows, rows[::-1] * 2):
        winners_df = select_winners(labelled(spark, input_rows))
        assert (
            collect_sorted_tuples(winners_df, "item_id", "action", "event_ts")
            == expected
        )
