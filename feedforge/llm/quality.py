"""Document-level quality rules and host-level filtering, implemented in Spark SQL.

If most of a host's documents fail the rules, its remaining documents are also likely to be low
quality. Each host's failure rate is first shrunk towards a beta prior estimated from all hosts, so
that a small host is not rejected because of a few bad pages.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from feedforge.llm.frames import (
    pack_passthrough_columns,
    salted_left_join,
    sanitize_text,
    unpack_passthrough_columns,
)
from feedforge.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8
# Bounds on the prior strength, as a pseudo-count of documents per host.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
VERDICT_COLUMNS = ("failed_rules", "host_failure_rate", "host_rejected", "kept")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A host is rejected if its pass rate is below `min_host_yield` times the corpus-wide pass rate.
    The threshold is relative so that a uniformly low-quality corpus does not lose every host.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 20
    max_dup_line_percent: int = 50
    mean_word_length: tuple[float, float] = (2, 20)
    min_host_yield: float = 0.5

    def failures(self) -> Column:
        """Return an array column of failed rule names, computed from the signal columns."""
        min_length, max_length = self.mean_word_length
        failure_conditions = {
            "too_short": f"n_words < {self.min_words}",
            "repeated_words": f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
            "symbols": f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words",
            "repeated_lines": f"100 * n_dup_lines > {self.max_dup_line_percent} * n_lines",
            "word_length": f"word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words",
        }
        return array_compact(
            array(*(when(expr(sql), name) for name, sql in failure_conditions.items()))
        )


def extract_domain(url: str) -> Column:
    """Extract the lowercase host from a URL column, without `www.`. Null if there is no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_documents(
    docs: DataFrame,
    host: str | Column = "source",
    rules: QualityRules = QualityRules(),
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_columns`, `SIGNAL_COLUMNS` and `VERDICT_COLUMNS` for each row.

    `kept` is true if the document passes every rule and its host is not rejected. Null or empty
    text fails as too short. A document with a null or empty host is evaluated on the document rules
    only and has a null `host_failure_rate`. Values exactly at a threshold pass. Duplicate rows are
    counted and evaluated individually.
    """
    return unpack_passthrough_columns(
        _evaluate_quality(docs, host, rules, passthrough_columns),
        *SIGNAL_COLUMNS,
        *VERDICT_COLUMNS,
    )


def filter_by_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as `kept`, with their original columns."""
    return unpack_passthrough_columns(
        _evaluate_quality(docs, host, rules, docs.columns).filter("kept")
    )


def evaluate_hosts(documents: DataFrame, min_yield: float) -> DataFrame:
    """Aggregate `failed_rules` by `host` into counts, a smoothed failure rate and a reject flag."""
    count_exprs = F.count("*").alias("n_rows"), expr(
        "count_if(size(failed_rules) > 0) AS n_failed"
    )
    host_stats = materialize(documents.groupBy("host").agg(*count_exprs), "hosts")
    has_host = col("host") != ""
    mean, strength = estimate_beta_prior(host_stats.filter(has_host))
    failure_rate = when(
        has_host, (col("n_failed") + mean * strength) / (col("n_rows") + strength)
    )
    is_rejected = coalesce(1 - failure_rate < min_yield * (1 - mean), lit(False))
    return host_stats.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the prior on host failure rates.

    Uses the method of moments after subtracting the sampling variance (Kleinman, 1973). If no
    excess variance remains, the hosts are indistinguishable and the maximum strength is used.
    """
    num_hosts, num_rows, num_failed, sum_rows_sq, weighted_failed_sq = (
        host_stats.selectExpr(
            "count(*)",
            "sum(n_rows)",
            "sum(n_failed)",
            "sum(pow(n_rows, 2))",
            "sum(pow(n_failed, 2) / n_rows)",
        ).first()
    )
    mean = num_failed / num_rows if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == num_rows or mean in (0, 1):
        return mean, MAX_PRIOR_STRENGTH
    overdispersion = (weighted_failed_sq - num_failed * mean) / (mean * (1 - mean)) - (
        num_hosts - 1
    )
    correlation = overdispersion / (num_rows - sum_rows_sq / num_rows - (num_hosts - 1))
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
    return mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def _evaluate_quality(
    docs: DataFrame,
    host: str | Column,
    rules: QualityRules,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    host_name = (col(host) if isinstance(host, str) else host).cast("string")
    texts = docs.select(
        pack_passthrough_columns(passthrough_columns),
        coalesce(host_name, lit("")).alias("host"),
        sanitize_text().alias("text"),
    )
    signals = materialize(
        _compute_signals(texts).withColumn("failed_rules", rules.failures()), "signals"
    )
    evaluated = salted_left_join(
        signals, evaluate_hosts(signals, rules.min_host_yield), "host"
    )
    return evaluated.withColumn(
        "kept", expr("size(failed_rules) = 0 AND NOT host_rejected")
    )


def _compute_signals(texts: DataFrame) -> DataFrame:
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    signal_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return tokenized.select(
        "row",
        "host",
        *(signal_exprs[name].cast("long").alias(name) for name in SIGNAL_COLUMNS),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of `WINDOW_WORDS` words that occurs more than once.

    If all n-gram hashes are distinct, there are no duplicates. The n-gram strings are only built
    and sorted for the remaining texts.
    """
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def build_ngram_struct(start: Column) -> Column:
        return struct(concat_ws(" ", get_ngram(start)).alias("text"), start.alias("at"))

    distinct_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(get_ngram(start)))
    )
    sorted_ngrams = sort_array(transform(starts, build_ngram_struct))
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(distinct_hashes) > size(words) - WINDOW_WORDS, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(sorted_ngrams, _find_repeated_window_starts),
                _count_covered_words,
            )
        )
    )


def _find_repeated_window_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, idx: Column) -> Column:
        return ngram["text"].isin(
            get(ordered, idx - 1)["text"], get(ordered, idx + 1)["text"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    non_overlapping_counts = transform(
        starts,
        lambda start, idx: least(get(starts, idx + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(non_overlapping_counts, lit(0), lambda acc, count: acc + count)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once.

    If `value` were referenced directly in a lambda, Spark would recompute it for every element.
    """
    return transform(array(value), func)[0]
