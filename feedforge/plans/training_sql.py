"""DuckDB SQL equivalents of the `plans.training` queries that can be expressed in SQL."""

from feedforge.plans.scoring_sql import scoring_ctes


def _ftrl_round_cte(number: int) -> str:
    return f"""weights_{number} AS MATERIALIZED (
    SELECT slot, active_rows, w.squares + gradient * gradient AS squares,
        w.weight - 0.01 * gradient / sqrt(w.squares + gradient * gradient) AS weight
    FROM weights_{number - 1} w JOIN (
        SELECT slot, sum(miss) AS gradient FROM (
            SELECT slot, 1 / (1 + exp(-sum(weight) OVER (PARTITION BY row_key))) - label AS miss
            FROM active JOIN weights_{number - 1} USING (slot))
        GROUP BY slot) USING (slot))"""


FTRL_WEIGHTS = f"""{scoring_ctes("(FROM examples WHERE split = 'train')")}, active AS MATERIALIZED (
    SELECT row_key, label, slot FROM filled JOIN linear_terms USING (row_key) WHERE slot < 850357
    UNION ALL
    SELECT row_key, label, -1 FROM filled
), weights_0 AS (
    SELECT slot, count(*) AS active_rows, 0.1::DOUBLE AS squares, 0::DOUBLE AS weight
    FROM active GROUP BY slot
), {', '.join(map(_ftrl_round_cte, range(1, 11)))}
SELECT slot, active_rows, weight FROM weights_10
"""
