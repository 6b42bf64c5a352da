"""DuckDB SQL equivalents of the queries in `plans.scoring`."""

from feedforge.plans.examples_sql import LATEST_FEATURES
from feedforge.plans.features_sql import encoding_ctes
from feedforge.schemas import FEATURES, default_value_sql


def _dense_layer_sql(layer: int, input_sql: str) -> str:
    output_expr = "bias + list_dot_product(weights::DOUBLE[], signal)"
    if layer < 4:
        output_expr = f"greatest({output_expr}, 0)"
    return f"""
    SELECT row_key, list({output_expr} ORDER BY unit) AS signal
    FROM ({input_sql}) JOIN model_layers ON layer = {layer} GROUP BY row_key"""


def scoring_ctes(source: str = "examples", key: str = "example_id") -> str:
    """Build a WITH clause with the linear and network inputs, their logits and the `scored` CTE."""
    return f"""{encoding_ctes(source, key)}, looked_up AS (
        SELECT row_key, feature, place, hash_bucket, e.linear_vector IS NOT NULL AS found,
            coalesce(e.linear_vector, repeat([0::FLOAT], width)) AS linear_vector,
            coalesce(e.network_vector, repeat([0::FLOAT], width)) AS network_vector
        FROM hashed LEFT JOIN model_embeddings e USING (feature, hash_bucket) WHERE width > 0
    ), embedded AS (
        SELECT row_key, flatten(list(linear_vector ORDER BY place)) AS linear_values,
            flatten(list(network_vector ORDER BY place)) AS network_values
        FROM looked_up GROUP BY row_key
    ), linear_terms AS (
        SELECT row_key, unnest([linear_start + place, 850026 + start + place]) AS slot,
            1::FLOAT AS amount
        FROM categories
        UNION ALL
        SELECT row_key, 26 + 50000 * place + hash_bucket, 1 FROM hashed WHERE width IS NULL
        UNION ALL
        SELECT row_key, 850357 + unnest(range(68)), unnest(linear_values) FROM embedded
    ), network_inputs AS (
        SELECT row_key, [report_num, share_num, like_num, comment_num, duration]::DOUBLE[]
            || [list_contains(ones, place)::DOUBLE FOR place IN range(331)]
            || network_values::DOUBLE[] AS signal
        FROM filled JOIN embedded USING (row_key)
        JOIN (SELECT row_key, list(start + place) AS ones FROM categories GROUP BY ALL)
            USING (row_key)
    ), linear_side AS (
        SELECT row_key, coalesce(sum(weight::DOUBLE * amount::DOUBLE), 0)
                + coalesce((SELECT weight FROM model_linear WHERE slot = -1), 0) AS linear_logit,
            coalesce(sum(weight::DOUBLE) FILTER (slot BETWEEN 26 AND 850025), 0) AS cross_logit
        FROM linear_terms LEFT JOIN model_linear USING (slot) GROUP BY row_key
    ), network_side AS (
        SELECT row_key, signal[1] AS network_logit
        FROM ({_dense_layer_sql(4, _dense_layer_sql(3, _dense_layer_sql(2, _dense_layer_sql(1, 'FROM network_inputs'))))})
    ), scored AS (
        SELECT filled.*, linear_logit + network_logit AS logit, round(logit, 8) AS score,
            1 / (1 + exp(least(-logit, 700))) AS probability,
            -ln(least(greatest(IF(label = 1, probability, 1 - probability), 1e-7), 1 - 1e-7))
                AS loss
        FROM filled JOIN linear_side USING (row_key) JOIN network_side USING (row_key)
    )"""


def _midrank_sql(source: str, partition_by: str) -> str:
    """Build a subquery that adds each row's `midrank` by score, as required by `_AUC_EXPR`."""
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
        + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS midrank,
        row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, example_id) AS standing
    FROM {source})"""


_AUC_EXPR = """(sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0) AS auc"""

EMBEDDING_LOOKUP = f"""{scoring_ctes()}
SELECT row_key AS example_id, feature, hash_bucket, found, linear_vector, network_vector
FROM looked_up
"""

EMBEDDING_COVERAGE = f"""{scoring_ctes()}
SELECT feature, (SELECT count(*) FROM model_embeddings WHERE feature = l.feature) AS stored_buckets,
    count(DISTINCT hash_bucket) AS used_buckets,
    count(DISTINCT hash_bucket) FILTER (found) AS covered_buckets,
    count(*) AS examples, count(*) FILTER (found) AS covered_examples
FROM looked_up l GROUP BY feature
"""

LINEAR_INPUT = f"""{scoring_ctes()}
SELECT example_id, label, list(slot::INT ORDER BY slot) AS slots,
    list(amount ORDER BY slot) AS slot_values
FROM filled JOIN linear_terms USING (row_key) WHERE slot IS NOT NULL AND amount <> 0 GROUP BY ALL
"""

NETWORK_INPUT = f"""{scoring_ctes()}
SELECT example_id, label, signal::FLOAT[] AS features
FROM filled JOIN network_inputs USING (row_key)
"""

LINEAR_LOGITS = f"""{scoring_ctes()}
SELECT row_key AS example_id, linear_logit, cross_logit FROM linear_side
"""

NETWORK_LOGITS = (
    f"{scoring_ctes()} SELECT row_key AS example_id, network_logit FROM network_side"
)

EXAMPLE_SCORES = f"""{scoring_ctes()}
SELECT example_id, user_id, item_id, logit, probability, (logit > 0)::INT AS predicted FROM scored
"""

TOP_ITEMS_PER_USER = f"""{scoring_ctes(f'(SELECT *, 0 AS label FROM ({LATEST_FEATURES}))', 'snapshot_id')}
SELECT pair_user_id AS user_id,
    row_number() OVER (PARTITION BY pair_user_id ORDER BY logit DESC, pair_item_id)::INT
        AS item_rank,
    pair_item_id AS item_id, snapshot_id, probability
FROM scored QUALIFY item_rank <= 10
"""

_SEGMENTED_ROWS = """(
    SELECT *, unnest(['all', 'user_country', 'item_lang']) AS dimension,
        unnest(['', user_country, item_lang]) AS segment
    FROM scored)"""
QUALITY_BY_SEGMENT = f"""{scoring_ctes()}
SELECT split, dimension, segment, count(*) AS examples, sum(label)::BIGINT AS positives,
    avg(probability) AS mean_probability, avg(loss) AS log_loss,
    avg(((logit > 0) = (label = 1))::INT) AS accuracy, {_AUC_EXPR}
FROM {_midrank_sql(_SEGMENTED_ROWS, 'split, dimension, segment')} GROUP BY ALL
"""

PER_USER_AUC = f"""{scoring_ctes()}
SELECT split, user_id, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives, {_AUC_EXPR},
    min(standing) FILTER (label = 1) AS first_positive_rank
FROM {_midrank_sql('scored', 'split, user_id')} GROUP BY ALL HAVING positives > 0 AND negatives > 0
"""

CALIBRATION_BINS = f"""{scoring_ctes()}
SELECT split, least(floor(probability * 10), 9)::INT AS bin, count(*) AS examples,
    sum(label)::BIGINT AS positives, avg(probability) AS mean_probability,
    avg(label) AS positive_rate
FROM scored GROUP BY ALL
"""

_ABLATED_FEATURE_EXPRS = ", ".join(
    f"IF(blanked = '{n}', {default_value_sql(n)}, {n}) AS {n}" for n in FEATURES
)
_ABLATION_VARIANTS = f"""(
    SELECT * REPLACE ({_ABLATED_FEATURE_EXPRS})
    FROM (SELECT *, unnest({['', *FEATURES]}) AS blanked FROM examples WHERE split = 'test'))"""
FEATURE_ABLATION = f"""{scoring_ctes(_ABLATION_VARIANTS, 'example_id || blanked')}
SELECT changed.blanked AS feature, avg(base.loss) AS base_log_loss, avg(changed.loss) AS log_loss,
    avg(abs(changed.probability - base.probability)) AS mean_shift
FROM scored changed JOIN scored base USING (example_id)
WHERE base.blanked = '' AND changed.blanked <> '' GROUP BY ALL
"""
