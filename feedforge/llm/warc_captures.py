"""Assemble WARC records into captures using their `WARC-Concurrent-To` identifiers.

Crawlers differ in which record references which, and may write a capture's records to different
files. Links are therefore treated as undirected, and records are matched by joins, not file order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from feedforge.llm.frames import salted_left_join
from feedforge.runtime import materialize

MAIN_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
MAX_COMPANIONS = 1000

_CONTENT_COLUMNS = ("record_id", "http_head", "payload", "truncated")


def assemble_captures(
    records: DataFrame, max_companions: int = MAX_COMPANIONS
) -> DataFrame:
    """Group materialized records into captures with nested `response`, `requests` and `metadata`.

    Each response, revisit or resource record defines a capture and supplies its id. A request or
    metadata record is assigned to the capture it is linked to, directly or else through one other
    such record. If several match, the smallest id is used. If none does, it becomes a capture with
    a null `response`. Records are deduplicated by id. Other types, such as warcinfo, are ignored.

    Each capture is one row. To limit row size, one with more than `max_companions` request and
    metadata records overflows into rows with a `part` above 0, which have no response.
    """
    type_col = col("record_type")
    main_records = records.filter(type_col.isin(*MAIN_TYPES)).dropDuplicates(
        ["record_id"]
    )
    companions = records.filter(type_col.isin(*COMPANION_TYPES)).dropDuplicates(
        ["record_id"]
    )
    assigned_companions = companions.join(
        _resolve_capture_ids(records), "record_id", "left"
    ).select(
        coalesce("capture_id", "record_id").alias("capture_id"),
        type_col,
        "url",
        "date",
        *_CONTENT_COLUMNS,
    )
    assigned_companions = materialize(assigned_companions, "companions")
    companion_counts = assigned_companions.groupBy("capture_id").agg(
        count("*").alias("n_rows")
    )
    oversized_captures = materialize(
        companion_counts.filter(col("n_rows") > max_companions), "crowded-captures"
    )
    part = expr(
        f"coalesce(pmod(xxhash64(record_id), ceil(n_rows / {max_companions})), 0)"
    )

    def collect_records(record_type: str) -> Column:
        return sort_array(
            collect_list(when(type_col == record_type, struct(*_CONTENT_COLUMNS)))
        )

    grouped_companions = (
        salted_left_join(assigned_companions, oversized_captures, "capture_id")
        .groupBy("capture_id", part.alias("part"))
        .agg(
            F.min("url").alias("other_url"),
            F.min("date").alias("other_date"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    response = struct(
        type_col,
        *_CONTENT_COLUMNS,
        "payload_bytes",
        "payload_digest",
        "stated_digest",
        "refers_to",
    )
    responses = main_records.select(
        col("record_id").alias("capture_id"),
        lit(0).cast("long").alias("part"),
        "url",
        "date",
        response.alias("response"),
    )
    return responses.join(
        grouped_companions, ["capture_id", "part"], "full"
    ).selectExpr(
        "capture_id",
        "part",
        "coalesce(url, other_url) AS url",
        "coalesce(date, other_date) AS date",
        "response",
        "coalesce(requests, array()) AS requests",
        "coalesce(metadata, array()) AS metadata",
    )


def metadata_field(name: str) -> Column:
    """Return the first value of the named field in a capture's metadata records, or null."""
    lines = concat_ws("\n", col("metadata.payload").cast("array<string>"))
    return get(regexp_extract_all(lines, lit(rf"(?im)^\Q{name}\E:[ \t]*(.*)$")), 0)


def join_revisit_originals(
    captures: DataFrame, refers_to: str, *columns: str
) -> DataFrame:
    """Add an `original` struct to materialized captures with the revisited capture's `columns`.

    It is null if the `refers_to` column is null or matches no capture. The join is salted to avoid
    skew from frequently revisited pages.
    """
    join_key = coalesce(refers_to, concat(lit("none for "), "capture_id"))
    revisits = captures.filter(col(refers_to).isNotNull()).groupBy(
        col(refers_to).alias("target")
    )
    originals = captures.filter("part = 0").select(
        col("capture_id").alias("target"), struct(*columns).alias("original")
    )
    revisited = revisits.agg(count("*").alias("n_rows")).join(
        originals, "target", "left"
    )
    keyed_captures = captures.withColumn("target", join_key)
    return salted_left_join(
        keyed_captures, materialize(revisited, "revisited"), "target"
    ).drop("target", "n_rows")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Return the `capture_id` of each `record_id` that is one or two hops from a main record."""
    directed_links = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    links = directed_links.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    main_ids = records.filter(col("record_type").isin(*MAIN_TYPES)).selectExpr(
        "record_id AS other"
    )
    min_capture_id = F.min("capture_id").alias("capture_id")
    links_to_main = links.join(main_ids, "other", "left_semi").withColumnRenamed(
        "other", "capture_id"
    )
    direct = materialize(
        links_to_main.groupBy("record_id").agg(min_capture_id), "concurrent"
    )
    indirect = links.join(direct.withColumnRenamed("record_id", "other"), "other").drop(
        "other"
    )
    candidates = direct.withColumn("direct", col("capture_id")).unionByName(
        indirect, True
    )
    return candidates.groupBy("record_id").agg(
        coalesce(F.min("direct"), F.min("capture_id")).alias("capture_id")
    )
