"""Label actions for engagement and deduplicate to one winning action per user-item pair."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedforge.functions.literals import text_literal
from feedforge.hours import HourWindow
from feedforge.schemas import PAIR_COLUMNS


@dataclass(frozen=True)
class LabelRule:
    """Maps actions to labels. Names are matched exactly, and unlisted actions are positive.

    A play is positive unless the fraction of the item played is below `completion`.
    """

    negative_actions: Sequence[str] = ("show", "unwanted")
    ignored_actions: Sequence[str] = ("click",)
    play_action: str = "duration"
    completion: float = 0.1

    @property
    def is_play(self) -> str:
        return _action_in_sql([self.play_action])

    @property
    def play_ratio(self) -> str:
        return f"IF({self.is_play}, try_divide(play_time, duration), NULL)"

    @property
    def can_label(self) -> str:
        """SQL predicate for non-ignored actions that have both ids and a timestamp.

        Plays also need a non-null play ratio, or they would default to label 1.
        """
        return (
            "user_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL"
            f" AND NOT {_action_in_sql(self.ignored_actions)}"
            f" AND NOT ({self.is_play} AND {self.play_ratio} IS NULL)"
        )

    @property
    def label(self) -> str:
        is_abandoned = f"{self.play_ratio} < {float(self.completion)!r}D"
        return f"IF({_action_in_sql(self.negative_actions)} OR {is_abandoned}, 0, 1)"


DEFAULT_RULE = LabelRule()
# Actions in a lower tier take precedence, regardless of timestamp.
PRECEDENCE_TIERS = range(4)

_WINNER_COLUMNS = (
    "1 - winner.passive AS label",
    "~winner.age AS event_ts",
    "winner.action",
)


def _action_in_sql(names: Sequence[str]) -> str:
    conditions = " OR ".join(f"action <=> {text_literal(name)}" for name in names)
    return f"({conditions or 'false'})"


def _precedence_sql(rule: LabelRule) -> str:
    """Return a SQL sort key that is lowest for the winner. `~` reverses time without overflow."""
    return f"struct(1 - label AS passive, {rule.is_play} AS play, ~event_ts AS age, action)"


def _tier_sql(rule: LabelRule) -> str:
    """Return SQL that encodes the first two precedence criteria as a tier from 0 to 3."""
    return f"2 * (1 - label) + int({rule.is_play}) AS tier"


def _winner_label_and_time_sql(condition: str) -> str:
    """Return a SQL aggregate for the winner's label and timestamp among rows matching `condition`.

    Only the latest timestamp per tier is tracked. These are fixed-width, so Spark can use hash
    aggregation instead of sorting.
    """
    latest_by_tier = [
        f"max(IF(tier = {tier} AND {condition}, event_ts, NULL))" for tier in range(4)
    ]
    label = f"int(coalesce({latest_by_tier[0]}, {latest_by_tier[1]}) IS NOT NULL)"
    return (
        f"struct({label} AS label, coalesce({', '.join(latest_by_tier)}) AS event_ts)"
    )


def label_actions(actions: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Keep the actions that can be labelled, and add `play_ratio` and `label`."""
    return actions.filter(rule.can_label).selectExpr(
        "*", f"{rule.play_ratio} AS play_ratio", f"{rule.label} AS label"
    )


def select_winners(
    labelled_actions: DataFrame,
    keys: Sequence[str] = PAIR_COLUMNS,
    totals: Sequence[str] = (),
    rule: LabelRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each key's winning `label`, `event_ts` and `action`, and sum the `totals` columns.

    Precedence is highest label, then explicit actions over plays, then latest timestamp, then
    smallest action name. The aggregation is associative, so per-batch results can be merged.
    """
    winner = expr(f"min({_precedence_sql(rule)}) AS winner")
    sums = [expr(f"sum({name}) AS {name}") for name in totals]
    return (
        labelled_actions.groupBy(*keys)
        .agg(winner, *sums)
        .selectExpr(*keys, *_WINNER_COLUMNS, *totals)
    )


def compute_pair_labels(
    actions: DataFrame, rule: LabelRule = DEFAULT_RULE
) -> DataFrame:
    """Label the actions and return the `label` and `event_ts` of each pair's winner."""
    ranked = label_actions(actions, rule).selectExpr(
        *PAIR_COLUMNS, "event_ts", _tier_sql(rule)
    )
    winners = ranked.groupBy(*PAIR_COLUMNS).agg(
        expr(f"{_winner_label_and_time_sql('true')} AS winner")
    )
    return winners.select(*PAIR_COLUMNS, "winner.*")


def collect_winners_per_pair(
    labelled_actions: DataFrame,
    windows: Sequence[HourWindow],
    rule: LabelRule = DEFAULT_RULE,
    hourly: bool = False,
) -> DataFrame:
    """Return one row per pair, with a `winners` array of each window's `label` and `event_ts`.

    `event_ts` is null for windows with no actions. Windows may overlap. The actions are shuffled
    once, by pair only, so a downstream join on the pair needs no further shuffle. With `hourly`,
    there is one row per pair and `log_hour` instead. `tier` is the minimum over a row's actions.
    """
    window_winners_sql = ", ".join(
        _winner_label_and_time_sql(window.condition) for window in windows
    )
    keys = [*PAIR_COLUMNS, "log_hour"] if hourly else PAIR_COLUMNS
    return (
        labelled_actions.selectExpr(
            *PAIR_COLUMNS, "log_hour", "event_ts", _tier_sql(rule)
        )
        .groupBy(*keys)
        .agg(expr(f"array({window_winners_sql}) AS winners"), expr("min(tier) AS tier"))
    )


def select_winners_by_window(
    labelled_actions: DataFrame,
    windows: Sequence[HourWindow],
    rule: LabelRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the winning `label` and `event_ts` for each pair and `window_index`."""
    return (
        collect_winners_per_pair(labelled_actions, windows, rule)
        .selectExpr(*PAIR_COLUMNS, "posexplode(winners) AS (window_index, winner)")
        .filter("winner.event_ts IS NOT NULL")
        .select(*PAIR_COLUMNS, "window_index", "winner.*")
    )
