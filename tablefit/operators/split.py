"""Train/test splits that are deterministic across runs, retries and partitionings.

Each split adds a ``side`` column instead of returning two DataFrames, so one pass covers both sets.
"""

import math
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from tablefit.functions.columns import column
from tablefit.functions.hashing import DEFAULT_SEED, NUM_HASH_BUCKETS, digest, ticket
from tablefit.sources.workspace import materialize

TRAIN, TEST = "train", "test"
DEFAULT_TEST_SHARE = 0.2

DIGEST_DIGITS = 32
DIGITS_PER_PASS = 3
SORTABLE_ROWS = 100_000
# Margin, in standard deviations, of the initial search around the expected holdout cutoff.
LIKELY_DEVIATIONS = 5


def training_rows(split: DataFrame) -> DataFrame:
    return split.filter(col("side") == TRAIN)


def holdout_rows(split: DataFrame) -> DataFrame:
    return split.filter(col("side") == TEST)


def weighted_split(
    df: DataFrame,
    key: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out approximately `test_share` of the rows, based only on each row's hashed key."""
    n_train_buckets = math.ceil(
        (1 - _parse_test_fraction(test_share)) * NUM_HASH_BUCKETS
    )
    return _with_split_label(df, ticket(column(key), seed) >= n_train_buckets)


def fold_number(key: str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return the zero-based fold index. The last of five folds is `weighted_split`'s test set."""
    if not 2 <= n_folds <= NUM_HASH_BUCKETS:
        raise ValueError(
            f"folds must lie between 2 and {NUM_HASH_BUCKETS}, got {n_folds}"
        )
    return floor(ticket(column(key), seed) * n_folds / NUM_HASH_BUCKETS)


def exact_split(
    df: DataFrame,
    key: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out exactly `test_share` of the rows (rounded up), taking the lowest key hashes.

    The key must be unique. To avoid a global sort or full shuffle, the cutoff hash is found by
    counting, and every row is then compared with it.
    """
    sort_key = struct(
        digest(column(key), seed).alias("digest"), column(key).alias("key")
    )
    cutoff_row = _find_holdout_cutoff(
        df.select(sort_key.alias("draw")).select("draw.*"),
        _parse_test_fraction(test_share),
    )
    if cutoff_row is None:
        return _with_split_label(df, lit(False))
    cutoff = struct(
        lit(cutoff_row.digest).alias("digest"), lit(cutoff_row.key).alias("key")
    )
    return _with_split_label(df, sort_key <= cutoff)


def random_split(
    df: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split a table that has no key, assigning duplicate rows independently.

    Rows are assigned by a hash of their file and row index. Unlike ``rand``, this does not depend
    on how files are split across tasks. Input not read directly from Parquet is materialized first.
    """
    test_fraction = _parse_test_fraction(test_share)
    if not _has_row_index(df):
        df = materialize(df, "unsplit")
    metadata = df.metadataColumn("_metadata")
    row_hash = xxhash64(
        lit(seed), metadata.file_name, metadata.file_size, metadata.row_index
    )
    return _with_split_label(
        df, shiftrightunsigned(row_hash, 1) < math.floor(test_fraction * 2**63)
    )


def with_row_numbers(df: DataFrame, key: str) -> DataFrame:
    """Add a unique surrogate key and materialize the result so that the key stays stable."""
    return materialize(df.withColumn(key, monotonically_increasing_id()), "numbered")


def _parse_test_fraction(test_share: float) -> Fraction:
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, got {test_share}")
    return Fraction(str(test_share))


def _with_split_label(df: DataFrame, held_out: Column) -> DataFrame:
    return df.withColumn("side", when(held_out, TEST).otherwise(TRAIN))


def _has_row_index(df: DataFrame) -> bool:
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return "row_index" in df.select(metadata).schema[0].dataType.names


def _find_holdout_cutoff(hashes_df: DataFrame, test_fraction: Fraction) -> Row | None:
    """Return the digest and key of the last test row in hash order, or None for empty input."""
    # Hashing dominates the cost of a pass, and a plain count skips it.
    n = hashes_df.count()
    if not n:
        return None
    position = math.ceil(test_fraction * n)
    return _try_find_hash_at_rank(hashes_df, position, n) or _find_hash_at_rank(
        hashes_df, position
    )


def _try_find_hash_at_rank(hashes_df: DataFrame, position: int, n: int) -> Row | None:
    """Find the hash at rank `position` of `n` in one pass, or None if outside the expected range.

    Digests are uniformly distributed, so only O(sqrt(n)) of them are likely candidates for that
    rank. Those are collected, while the digests below and above them are only counted.
    """
    expected = position / n
    margin = LIKELY_DEVIATIONS * (math.sqrt(position * (1 - expected)) + 1) / n
    if 2 * margin * n > SORTABLE_ROWS:
        return None
    hash_space = 16**DIGEST_DIGITS
    bounds = (
        min(max(0, int(p * hash_space)), hash_space - 1)
        for p in (expected - margin, expected + margin)
    )
    low, high = (lit(f"{bound:0{DIGEST_DIGITS}x}") for bound in bounds)
    clamped_digest = least(greatest("digest", low), high).alias("digest")
    candidate_key = when(col("digest").between(low, high), col("key")).alias("key")
    for row in (
        hashes_df.groupBy(clamped_digest, candidate_key)
        .count()
        .orderBy("digest", "key")
        .take(SORTABLE_ROWS)
    ):
        position -= row["count"]
        if position <= 0:
            return None if row.key is None else row
    return None


def _find_hash_at_rank(hashes_df: DataFrame, position: int) -> Row:
    """Find the hash at rank `position` by radix selection, for any distribution of digests.

    Each pass extends the prefix by three hex digits, counts the remaining rows per prefix and keeps
    the one prefix in 4,096 that contains the rank, so two passes are enough for a trillion rows.
    """
    for prefix_len in range(DIGITS_PER_PASS, DIGEST_DIGITS, DIGITS_PER_PASS):
        counts = sorted(
            hashes_df.groupBy(substring("digest", 1, prefix_len)).count().collect()
        )
        for prefix, size in counts:
            if position <= size:
                hashes_df = hashes_df.filter(col("digest").startswith(prefix))
                break
            position -= size
        if size <= SORTABLE_ROWS:
            return hashes_df.orderBy("digest", "key").offset(position - 1).first()
    raise ValueError("An exact split needs a unique key")
