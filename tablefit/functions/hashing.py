"""Seeded hashes of row keys, for sampling that is deterministic across engines and retries."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

DEFAULT_SEED = 42
NUM_HASH_BUCKETS = 10_000


def digest(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return the hex MD5 digest of ``seed|key``. Sorting by it gives a pseudorandom row order."""
    return md5(concat(lit(f"{seed}|"), key.cast("string")))


def ticket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform bucket ID below `NUM_HASH_BUCKETS` from the digest's first 8 hex digits."""
    return (
        conv(substring(digest(key, seed), 1, 8), 16, 10).cast("bigint")
        % NUM_HASH_BUCKETS
    )
