"""SQL expressions for composite keys, hashes and hash buckets."""

from collections.abc import Sequence


def concat_key(*values: str) -> str:
    """Return SQL that joins non-null values with '|' as strings, with integers in decimal."""
    casts_sql = ", ".join(f"CAST({value} AS STRING)" for value in values)
    return f"concat_ws('|', {casts_sql})"


def md5_hash(*values: str) -> str:
    """Return SQL for the first 60 bits of the key's MD5, which any serving system can reproduce."""
    return f"CAST(conv(substr(md5({concat_key(*values)}), 1, 15), 16, 10) AS BIGINT)"


def fast_hash(*values: str) -> str:
    """Return SQL for Spark's XXH64 hash of the typed values, which avoids string conversion."""
    return f"xxhash64({', '.join(values)})"


HASH_FUNCTIONS = {"md5": md5_hash, "xxhash64": fast_hash}


def bucket_of(
    values: Sequence[str], num_buckets: int, hash_name: str = "xxhash64"
) -> str:
    """Return SQL that hashes one or more non-null values to a bucket in [0, `num_buckets`)."""
    return f"CAST(pmod({HASH_FUNCTIONS[hash_name](*values)}, {num_buckets}) AS INT)"
