"""Queries that run the corpus operators with production settings on `documents` and `pages`."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, when

from feedforge.llm import mixing, quality, sharding
from feedforge.llm.context_mixing import MixingModel
from feedforge.llm.jaccard import jaccard_clusters
from feedforge.llm.language import LanguageProfiles
from feedforge.llm.license_templates import MENTION_TEMPLATES
from feedforge.llm.licenses import scan_licenses
from feedforge.llm.packing import pack_documents
from feedforge.llm.unigrams import score_unigrams
from feedforge.llm.warc_captures import (
    assemble_captures,
    metadata_field,
    join_revisit_originals,
)
from feedforge.llm.warc_files import read_records, write_archives
from feedforge.runtime import new_scratch_path, materialize
from feedforge.sources.tables import table_path

NUM_SHARDS = 256
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, "documents"))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary's path in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def shard_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Assign each document a lookup table slot and one of 256 shards."""
    shards = sharding.make_shard_names(NUM_SHARDS)
    return sharding.assign_shards(read_documents(spark, table_dir), shards)


def language_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each text's log10 probability under the context-mixing and unigram models.

    10% of the documents are held out from training.
    """
    held_out = in_fold(0, 10).alias("held_out")
    docs = read_documents(spark, table_dir).select("doc_id", "text", held_out)
    train_docs = docs.filter("NOT held_out")
    mixing_scores = MixingModel.fit(train_docs).scores(spark)
    scored = score_unigrams(
        docs, train_docs, ["doc_id", "held_out"], mixed=mixing_scores
    )
    return scored.select("*", "mixed.*").drop("mixed")


def identify_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Identify each text's language using hyperdimensional profiles.

    25% of the documents are held out from training.
    """
    docs = read_documents(spark, table_dir)
    profiles = LanguageProfiles.fit(docs.filter(~in_fold(2, 4)))
    texts = docs.select("doc_id", in_fold(2, 4).alias("held_out"), "text")
    return profiles.identify(texts).drop("text")


def quality_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's quality signals and filter results, using `source` as the host."""
    evaluated = quality.evaluate_documents(read_documents(spark, table_dir))
    return evaluated.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
        "host_rejected",
    )


def archive_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and summarize each page's capture."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        spark.read.parquet(table_path(table_dir, "pages")),
        archive_dir,
        datetime.now(UTC),
    )
    metadata_payload = when(col("record_type") == "metadata", col("payload"))
    records = materialize(
        read_records(spark, archive_dir).withColumn("payload", metadata_payload),
        "records",
    )
    captures = assemble_captures(records).select(
        "capture_id",
        "part",
        metadata_field("page-id").cast("long").alias("page_id"),
        "response.*",
    )
    payload_columns = "payload_bytes", "payload_digest"
    resolved = join_revisit_originals(
        materialize(captures, "captures"), "refers_to", "page_id", *payload_columns
    )
    return resolved.selectExpr(
        "page_id",
        *(
            f"IF(record_type = 'revisit', original.{name}, {name}) AS {name}"
            for name in payload_columns
        ),
        "record_type",
        "original.page_id AS refers_to",
    )


def mixture_schedule(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's position in a Pfair mixture that downweights large sources."""
    docs = read_documents(spark, table_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", length("text").alias("size")), "sizes"
    )
    scheduled = mixing.interleave(
        doc_sizes,
        mixing.compute_temperature_weights(doc_sizes, size="size"),
        size="size",
    )
    return scheduled.select("doc_id", "source", *mixing.SCHEDULE_COLUMNS)


def license_findings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each text's license labels. The base columns cover only `MENTION_TEMPLATES` hits."""
    scanned = scan_licenses(read_documents(spark, table_dir).select("doc_id", "text"))
    mentions = F.filter(
        "matches", lambda match: match["template"] < len(MENTION_TEMPLATES)
    )
    return scanned.withColumn("mentions", mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coverage AS score",
    )


def near_duplicate_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Documents are linked if their three-word shingles have a Jaccard similarity of at least 0.9.
    """
    return jaccard_clusters(read_documents(spark, table_dir), width=3, threshold=0.9)


def packed_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with a token ID checksum."""
    pieces = pack_documents(read_documents(spark, table_dir), resolve_tokenizer_path())
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "hilbert_key",
    )
