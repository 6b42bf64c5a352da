"""DuckDB reference queries for `plans.features`.

Sizes and offsets are hard-coded rather than read from the layout, to verify it independently.
"""

from feedforge.features.layout import CROSSES, INDICATOR_NAMES, VOCABULARY_FEATURE_NAMES
from feedforge.schemas import FEATURES, default_value_sql

_IDENTITY_CARDINALITIES = {
    "user_level": 8,
    "user_gender": 4,
    "user_age": 6,
    "media_type": 9,
    "recall_level": 4,
    "song_genres": 37,
}


def encoding_ctes(
    source_table: str = "examples", key_column: str = "example_id"
) -> str:
    """Build CTEs for null filling (`filled`), indexing (`categories`) and hashing (`hashed`)."""
    defaults_sql = ", ".join(
        f"coalesce({name}, {default_value_sql(name)}) AS {name}" for name in FEATURES
    )
    crosses_sql = ", ".join(
        f"{cross.left} || '|' || {cross.right}" for cross in CROSSES
    )
    return f"""
    WITH filled AS (SELECT {key_column} AS row_key, * REPLACE ({defaults_sql}) FROM {source_table}
    ), blocks(feature, start, width, linear_start) AS (VALUES
        ('user_country', 0, 151, NULL), ('user_province', 151, 29, NULL),
        ('user_gender', 180, 4, NULL), ('user_age', 184, 6, 0), ('user_level', 190, 8, 6),
        ('has_profile', 198, 2, 14), ('item_lang', 200, 30, NULL), ('grade', 230, 6, 16),
        ('media_type', 236, 9, NULL), ('recall_level', 245, 4, 22), ('song_src', 249, 45, NULL),
        ('song_genres', 294, 37, NULL)
    ), known AS (
        SELECT feature, unnest(coalesce(terms, range(width)::TEXT[])) AS term,
            unnest(range(width))::INT AS place
        FROM blocks LEFT JOIN vocabularies USING (feature)
    ), categories AS (
        SELECT * FROM (
            SELECT row_key, unnest({list(INDICATOR_NAMES)}) AS feature,
                unnest([{', '.join(f'{name}::TEXT' for name in INDICATOR_NAMES)}]) AS term
            FROM filled)
        JOIN blocks USING (feature) LEFT JOIN known USING (feature, term)
    ), hashed AS (
        SELECT *, (('0x' || md5(term)[:15])::BIGINT % buckets)::INT AS hash_bucket FROM (
            SELECT row_key,
                unnest(['user_id', 'item_id', 'pub_id', 'song_id', 'artist_id']) AS feature,
                unnest([user_id, item_id, pub_id, song_id, artist_id]::TEXT[]) AS term,
                unnest([200000, 100000, 100000, 20000, 20000]) AS buckets,
                unnest([16, 16, 16, 10, 10]) AS width, unnest(range(5)) AS place
            FROM filled
            UNION ALL
            SELECT row_key, unnest({[cross.name for cross in CROSSES]}), unnest([{crosses_sql}]),
                50000, NULL, unnest(range(17))
            FROM filled)
    )"""


_VOCABULARY_INDEX_EXPRS = (
    f"max(coalesce(place, -1)) FILTER (feature = '{name}') AS {name}_index"
    for name in VOCABULARY_FEATURE_NAMES
)
VOCABULARY_INDICES = f"""{encoding_ctes()}
SELECT row_key AS example_id, {', '.join(_VOCABULARY_INDEX_EXPRS)} FROM categories GROUP BY row_key
"""

_IDENTITY_INDEX_EXPRS = (
    f"IF({name} < 0 OR {name} >= {cardinality}, -1, coalesce({name}, 0)) AS {name}_index"
    for name, cardinality in _IDENTITY_CARDINALITIES.items()
)
IDENTITY_INDICES = f"""
SELECT example_id, {', '.join(_IDENTITY_INDEX_EXPRS)},
    {' + '.join(f'({name}_index < 0)::INT' for name in _IDENTITY_CARDINALITIES)} AS out_of_range
FROM examples
"""

INDICATOR_POSITIONS = f"""{encoding_ctes()}
SELECT row_key AS example_id,
    coalesce(list(start + place ORDER BY start) FILTER (place IS NOT NULL), []) AS positions
FROM categories GROUP BY row_key
"""

EPOCH_BATCHES = """
SELECT epoch, example_id, label, place // 5120 AS batch_id, (place % 5120)::INT AS batch_offset
FROM (
    SELECT *, row_number() OVER (ORDER BY epoch, example_id) - 1 AS place
    FROM (SELECT *, unnest(range(10))::INT AS epoch FROM examples WHERE split = 'train'))
"""

HASH_COLLISIONS = f"""{encoding_ctes()}
SELECT feature, sum(held)::BIGINT AS distinct_values, count(*) AS used_buckets,
    sum(IF(held > 1, held, 0))::BIGINT AS colliding_values,
    sum(IF(held > 1, holders, 0))::BIGINT AS colliding_rows, max(held) AS max_bucket_values
FROM (
    SELECT feature, hash_bucket, count(DISTINCT term) AS held, count(*) AS holders
    FROM hashed GROUP BY ALL)
GROUP BY feature
"""

TRAIN_TEST_OVERLAP = f"""{encoding_ctes()}, ids AS (
    SELECT feature AS kind, term, split FROM hashed JOIN filled USING (row_key) WHERE width > 0
    UNION ALL
    SELECT 'pair', user_id || '|' || item_id, split FROM filled
)
SELECT kind, count(DISTINCT term) FILTER (split = 'train') AS train_values,
    count(DISTINCT term) FILTER (split = 'test') AS test_values,
    count(DISTINCT term) FILTER (split = 'test' AND trained) AS shared_values,
    count(*) FILTER (split = 'test') AS test_rows, count(*) FILTER (NOT trained) AS cold_rows
FROM (SELECT *, bool_or(split = 'train') OVER (PARTITION BY kind, term) AS trained FROM ids)
GROUP BY kind
"""

_SPLIT_PROFILE_EXPRS = (
    f"""count(*) FILTER (split = '{split}') AS {split}_rows,
    count(*) FILTER (split = '{split}')
        / (SELECT nullif(count(*), 0) FROM filled WHERE split = '{split}') AS {split}_share,
    avg(label) FILTER (split = '{split}') AS {split}_rate"""
    for split in ("train", "test")
)
FEATURE_VALUE_PROFILE = f"""{encoding_ctes()}
SELECT feature, term, {', '.join(_SPLIT_PROFILE_EXPRS)}
FROM categories JOIN filled USING (row_key) GROUP BY feature, term
"""

VOCABULARY_COVERAGE = f"""{encoding_ctes()}
SELECT split, feature, count(place) AS known_rows, count(*) FILTER (term = '') AS empty_rows,
    count(*) FILTER (stray) AS unknown_rows, count(DISTINCT term) FILTER (stray) AS unknown_values,
    first(term ORDER BY holders DESC, term) FILTER (stray) AS top_unknown,
    (max(width) - count(DISTINCT place))::INT AS unused_positions
FROM (
    SELECT *, place IS NULL AND term <> '' AS stray,
        count(*) OVER (PARTITION BY split, feature, term) AS holders
    FROM categories JOIN filled USING (row_key))
GROUP BY split, feature
"""

EXTENDED_VOCABULARIES = f"""{encoding_ctes()}, seen AS (
    SELECT feature, term, count(*) AS holders FROM categories JOIN filled USING (row_key)
    WHERE split = 'train' AND term <> '' GROUP BY ALL
)
SELECT feature, term,
    (row_number() OVER (PARTITION BY feature ORDER BY place NULLS LAST, term) - 1)::INT
        AS term_index,
    coalesce(holders, 0) AS train_rows, place IS NULL AS is_new
FROM known FULL JOIN seen USING (feature, term)
WHERE feature IN (SELECT feature FROM vocabularies)
"""
