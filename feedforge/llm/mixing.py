"""Mix data sources to target weights with Pfair scheduling (Baruah et al., 1996) in Spark SQL.

Each source's documents are shuffled and split into fixed-size blocks. Block j of a source with
share w is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is
assigned the released block with the earliest deadline, so after any number of slots every source
is less than one block away from its target share.

With integer weights the schedule is periodic, and the period is the sum of the weights. A period
depends only on the weights, so a block's slot can be computed with arithmetic and a lookup. Sources
of equal weight are scheduled as a group, so the source list can stay in a DataFrame of any size.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from feedforge.llm.frames import (
    pack_passthrough_columns,
    salted_left_join,
    literal_table,
    sanitize_text,
    unpack_passthrough_columns,
)
from feedforge.runtime import (
    new_scratch_path,
    get_shuffle_partitions,
    dataframe_from_rows,
    materialize,
)

# Catch-all key in a weights mapping: pools all unlisted sources, including the null source.
OTHER_SOURCES = None
BLOCK_SIZE = 4096
MAX_PERIOD = 2**20
# Weights are scaled down only as long as every source keeps at least this many blocks per period.
WEIGHT_RESOLUTION = 10_000
# Broadcast thresholds, in rows. Larger source or slot tables use a shuffle join.
BROADCAST_SOURCES = 2**16
BROADCAST_SLOTS = 2**20
RUNS_AT_ONCE = 2**16
RUN_SLOTS = 2**16
SCHEDULE_COLUMNS = (
    "target_share",
    "epoch",
    "block",
    "block_offset",
    "release",
    "deadline",
    "slot",
    "in_mixture",
)

Weights = Mapping[str | None, int] | DataFrame
# (quota, number of consecutive streams with that quota). A quota is a stream's blocks per period.
Quotas = Sequence[tuple[int, int]]


def compute_temperature_weights(
    docs: DataFrame,
    temperature: float = 2.0,
    source: str = "source",
    size: str | None = None,
) -> DataFrame:
    """Compute weights that use small sources in full and downweight large ones.

    A source x times the mean size gets a relative weight of x if x <= 1, and x ** (1 / temperature)
    otherwise. Returns one row per source, including the null source, with its `name` and `weight`
    (the relative weight multiplied by the mean size).
    """
    source_sizes = docs.groupBy(col(source).cast("string").alias("name"))
    source_sizes = materialize(
        source_sizes.agg(F.sum(_size_column(size)).alias("size")), "source-sizes"
    )
    total_size, num_sources = source_sizes.agg(F.sum("size"), F.count("*")).first()
    mean_size = total_size / num_sources if num_sources else 1
    scaled_size = ceil(mean_size * (col("size") / mean_size) ** (1 / temperature))
    return source_sizes.select("name", least("size", scaled_size).alias("weight"))


def iter_period_runs(quotas: Quotas) -> Iterator[tuple[int, int, int, int]]:
    """Yield one period as (first stream, length, turn, first slot) runs. Quotas must be positive.

    Within a run, consecutive streams take consecutive slots, each for its block number `turn`.
    Streams with the same quota share release times and deadlines, so they are queued as one entry.
    """
    period = sum(quota * count for quota, count in quotas)
    group_bounds = [0, *accumulate(count for _, count in quotas)]
    pending = [(0, group, 0) for group in range(len(quotas))]
    ready = []
    slot = 0
    while slot < period:
        while pending[0][0] <= slot:
            _, group, turn = pending[0]
            release, remainder = divmod((turn + 1) * period, quotas[group][0])
            heapq.heapreplace(pending, (release, group, turn + 1))
            heapq.heappush(
                ready,
                (
                    release + bool(remainder),
                    group_bounds[group],
                    group_bounds[group + 1],
                    turn,
                ),
            )
        deadline, first_stream, stop_stream, turn = heapq.heappop(ready)
        length = min(stop_stream - first_stream, pending[0][0] - slot, RUN_SLOTS)
        yield first_stream, length, turn, slot
        slot += length
        if first_stream + length < stop_stream:
            heapq.heappush(ready, (deadline, first_stream + length, stop_stream, turn))


def compute_period_slots(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each weight within one period. Weights must be positive."""
    slots = [[] for _ in weights]
    for stream, _, _, slot in iter_period_runs([(weight, 1) for weight in weights]):
        slots[stream].append(slot)
    return slots


def interleave(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    source: str = "source",
    size: str | None = None,
    seed: int = 0,
    epochs: Mapping[str | None, int] | None = None,
) -> DataFrame:
    """Add `SCHEDULE_COLUMNS` to every row. Sort by `slot`, `block_offset` for the mixture order.

    Document sizes come from the `size` column (e.g. token counts) and default to the text length.
    Null and empty values count as 1. A document is assigned to the block it starts in, and a long
    one also spans the following blocks. `in_mixture` is true before the first slot whose source is
    exhausted; later rows are surplus that cannot be included at the target weights.

    `weights` is either a mapping of source names to integers, or a DataFrame with one row per
    source, as returned by `compute_temperature_weights`. In a DataFrame, weights are sizes, which
    are rounded up to whole blocks, and a null name matches only the null source.

    Each source is read once unless `epochs` upsamples it. Its rows are then emitted once per
    zero-based `epoch`, and each epoch is reshuffled.

    Sources without documents are skipped and their weight is redistributed. Rows from a source with
    a missing or zero weight get a null slot. Duplicate rows are preserved. Rows with equal or null
    IDs are adjacent within their source.
    """
    epochs = epochs or {}
    if block_size < 1 or min(epochs.values(), default=1) < 1:
        raise ValueError("the block size and all epochs must be at least 1")
    rows = docs.select(
        pack_passthrough_columns(docs.columns),
        col(source).cast("string").alias("name"),
        _size_column(size).alias("size"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    if isinstance(weights, DataFrame):
        rows, quotas = _assign_streams_from_table(rows, weights, epochs, block_size)
    else:
        rows, quotas = _assign_streams_from_mapping(rows, weights, epochs)
    row_offsets, stream_sizes = _compute_stream_offsets(rows)
    period = sum(quota * count for quota, count in quotas) or 1
    turn_schedule = _build_turn_schedule(docs.sparkSession, quotas)
    turn_schedule = (
        broadcast(turn_schedule) if period <= BROADCAST_SLOTS else turn_schedule
    )

    def assign_slots(blocks: DataFrame) -> DataFrame:
        block_turns = blocks.selectExpr("*", "block % quota AS turn")
        block_turns = block_turns.join(turn_schedule, ["stream", "turn"], "left")
        return block_turns.selectExpr(
            "*", f"block DIV quota * {period} + phase AS slot"
        )

    scheduled = (
        row_offsets.selectExpr(
            "*",
            f"start DIV {block_size} AS block",
            f"start % {block_size} AS block_offset",
        )
        .transform(assign_slots)
        .selectExpr(
            "*",
            f"quota / {period} AS target_share",
            f"block * {period} DIV quota AS release",
            f"((block + 1) * {period} + quota - 1) DIV quota AS deadline",
        )
    )
    first_empty_blocks = stream_sizes.selectExpr(
        "*", f"(size + {block_size - 1}) DIV {block_size} AS block"
    )
    end_slot = assign_slots(first_empty_blocks).agg(F.min("slot")).first()[0] or 0
    in_mixture = coalesce(col("slot") < end_slot, lit(False))
    return unpack_passthrough_columns(
        scheduled.withColumn("in_mixture", in_mixture), *SCHEDULE_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    source: str = "source",
    size: str | None = None,
    seed: int = 0,
    epochs: Mapping[str | None, int] | None = None,
) -> DataFrame:
    """Return the longest mixture that satisfies the weights, in schedule order.

    An input row is emitted more than once only if `epochs` upsamples its source.
    """
    packed = docs.select(
        pack_passthrough_columns(docs.columns),
        "doc_id",
        col(source).alias("source"),
        _size_column(size).alias("size"),
    )
    scheduled = interleave(
        packed, weights, block_size, size="size", seed=seed, epochs=epochs
    )
    return unpack_passthrough_columns(
        scheduled.filter("in_mixture").orderBy("slot", "block_offset")
    )


def _size_column(column: str | None) -> Column:
    return greatest(col(column) if column else F.length(sanitize_text()), lit(1)).cast(
        "long"
    )


def _assign_streams_from_mapping(
    rows: DataFrame, weights: Mapping[str | None, int], epochs: Mapping[str | None, int]
) -> tuple[DataFrame, Quotas]:
    """Add `stream`, `quota` and `epochs` columns. Streams without a quota get negative IDs."""
    if min(weights.values(), default=0) < 0 or sum(weights.values()) > MAX_PERIOD:
        raise ValueError(f"weights of 0 or more must sum to {MAX_PERIOD} at most")
    if not epochs.keys() <= weights.keys():
        raise ValueError("epochs must name only sources that have a weight")
    spark = rows.sparkSession
    names = [*sorted(weights.keys() - {OTHER_SOURCES}), OTHER_SOURCES]
    source_lookup = literal_table(spark, enumerate(names), "listed INT, name STRING")
    rows = rows.join(broadcast(source_lookup), "name", "left").fillna(
        len(names) - 1, "listed"
    )
    present_names = [
        names[idx] for (idx,) in sorted(rows.select("listed").distinct().collect())
    ]
    active_weights = {
        name: weights[name] for name in present_names if weights.get(name)
    }
    weight_gcd = math.gcd(*active_weights.values())
    assignments = {
        name: (stream, active_weights[name] // weight_gcd)
        for stream, name in enumerate(active_weights)
    }
    streams = [
        (idx, *assignments.get(name, (-1 - idx, None)), epochs.get(name, 1))
        for idx, name in enumerate(names)
    ]
    streams = literal_table(
        spark, streams, "listed INT, stream LONG, quota LONG, epochs INT"
    )
    return rows.join(broadcast(streams), "listed"), [
        (quota, 1) for _, quota in assignments.values()
    ]


def _assign_streams_from_table(
    rows: DataFrame,
    weights: DataFrame,
    epochs: Mapping[str | None, int],
    block_size: int,
) -> tuple[DataFrame, Quotas]:
    """Add `stream`, `quota` and `epochs` columns. Streams are numbered in ascending quota order.

    Only distinct quotas are collected to the driver. A period of p slots has fewer than
    (2 * p) ** 0.5 of them.
    """
    spark = rows.sparkSession
    # Use a non-null join key so that the null source matches like any other.
    join_key = expr("coalesce(concat('=', name), '') AS key")
    positive_weights = weights.filter("weight > 0").select(join_key, "weight")
    epoch_lookup = literal_table(
        spark, epochs.items(), "name STRING, epochs INT"
    ).select(join_key, "epochs")
    if epochs and not epoch_lookup.join(positive_weights, "key", "anti").isEmpty():
        raise ValueError("epochs must name only sources that have a weight")
    rows = rows.select("*", join_key)
    sources = (
        rows.groupBy("key")
        .agg(F.count("*").alias("n_rows"))
        .join(positive_weights, "key")
    )
    sources = materialize(
        sources.selectExpr("*", f"ceil(weight / {block_size}) AS blocks"), "sources"
    )
    min_blocks, num_sources = sources.agg(F.min("blocks"), F.count("*")).first()
    sources = sources.selectExpr(
        "key",
        "n_rows",
        f"blocks DIV {max(1, (min_blocks or 0) // WEIGHT_RESOLUTION)} AS quota",
        f"pmod(xxhash64(key), {get_shuffle_partitions(spark)}) AS stripe",
    )
    quotas = sorted(map(tuple, sources.groupBy("quota").count().collect()))
    first_stream_ids = zip(dict(quotas), accumulate((n for _, n in quotas), initial=0))
    stripe_sizes = sources.groupBy("quota", "stripe").agg(F.count("*").alias("size"))
    stripe_offset = _preceding_size_sum(Window.partitionBy("quota").orderBy("stripe"))
    index_in_stripe = (
        row_number().over(Window.partitionBy("quota", "stripe").orderBy("key")) - 1
    )
    streams = (
        sources.join(
            stripe_sizes.select("quota", "stripe", stripe_offset.alias("base")),
            ["quota", "stripe"],
        )
        .join(
            broadcast(literal_table(spark, first_stream_ids, "quota LONG, first LONG")),
            "quota",
        )
        .select(
            "key",
            "n_rows",
            "quota",
            (col("first") + col("base") + index_in_stripe).alias("stream"),
        )
    )
    streams = materialize(streams, "streams")
    if num_sources <= BROADCAST_SOURCES:
        rows = rows.join(broadcast(streams), "key", "left")
    else:
        rows = salted_left_join(rows, streams, "key")
    rows = rows.join(broadcast(epoch_lookup), "key", "left")
    return rows.fillna({"stream": -1, "epochs": 1}), quotas


def _build_turn_schedule(spark: SparkSession, quotas: Quotas) -> DataFrame:
    """Build the lookup table from (`stream`, `turn`) to `phase`, the slot within a period.

    The runs are written to scratch storage in batches.
    """
    scratch_path = new_scratch_path(spark, "turns")
    schema = "first LONG, length LONG, turn LONG, slot LONG"
    for batch in batched(iter_period_runs(quotas), RUNS_AT_ONCE) if quotas else [()]:
        dataframe_from_rows(spark, batch, schema).coalesce(1).write.parquet(
            scratch_path, "append"
        )
    runs = spark.read.schema(schema).parquet(scratch_path)
    exploded = runs.selectExpr("*", "explode(sequence(0L, length - 1)) AS step")
    return exploded.selectExpr("first + step AS stream", "turn", "slot + step AS phase")


def _compute_stream_offsets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's `start` offset in its stream per `epoch`, and each stream's total size.

    Each epoch is ordered by a hash of the document ID and partitioned into stripes by the hash's
    leading bits. Running totals are computed per stripe to spread a large source across all tasks.
    """
    stripe_bits = (4 * get_shuffle_partitions(rows.sparkSession)).bit_length()
    epoch_rows = (
        rows.withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("draw", expr("IF(epoch = 0, draw, xxhash64(draw, epoch))"))
        .selectExpr(
            "row",
            "epoch",
            "size",
            "draw",
            "stream",
            "quota",
            f"epoch * {2**stripe_bits}L + shiftright(draw, {64 - stripe_bits}) AS stripe",
        )
    )
    total_size = F.sum("size").alias("size")
    stripe_sizes = materialize(
        epoch_rows.groupBy("stream", "quota", "stripe").agg(total_size), "stripes"
    )
    stripe_offset = _preceding_size_sum(Window.partitionBy("stream").orderBy("stripe"))
    offset_in_stripe = _preceding_size_sum(
        Window.partitionBy("stream", "stripe").orderBy("draw", "size")
    )
    base_offsets = stripe_sizes.select("stream", "stripe", stripe_offset.alias("base"))
    row_offsets = epoch_rows.join(base_offsets, ["stream", "stripe"]).withColumn(
        "start", col("base") + offset_in_stripe
    )
    stream_sizes = stripe_sizes.groupBy("stream", "quota").agg(total_size)
    return row_offsets.select("row", "epoch", "stream", "quota", "start"), stream_sizes


def _preceding_size_sum(window: WindowSpec) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )
