"""Many-to-one joins for fact tables with skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from churnledger.rules import SEED
from churnledger.runtime import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 1024**2
MAX_HOT_KEYS = 1000

_BYTES_PER_FIELD = 16
_SKEW_PROBE_SHARE = 0.01
_EXACT_TYPES = ("string", "int", "bigint", "boolean", "date")
_SALT = "_salt"
_SUPPORTED = ("inner", "left", "left_semi", "left_anti")
# Each key sets four bits in one 64-bit Bloom filter word. Each position uses six hash bits; the rest select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24
_KEYS_PER_WORD = 3


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    clustered_by: str | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)`` without sending all rows of a hot key to one task.

    The lookup is broadcast if its estimated size is small enough. Otherwise, fact rows with hot keys
    are salted across all partitions and only those keys' lookup rows are replicated. Either way, the
    result matches a plain join. Set ``clustered_by`` to preserve the facts' existing clustering on a column.

    Prefer aggregating the facts by key where possible. Both sides may be evaluated twice, so pass
    scans or checkpoints rather than expensive plans. Filter the facts and prune their columns
    beforehand, because the optimizer cannot push anything down past the salt.
    """
    if how not in _SUPPORTED:
        raise ValueError(f"a lookup join is one of {_SUPPORTED}, not {how!r}")
    keys = list(keys)
    if _fits_broadcast_limit(lookup):
        return facts.join(broadcast(lookup), keys, how)

    n_partitions = get_shuffle_partitions(facts.sparkSession)
    key_hash = _key_hash(facts, keys)
    is_hot_key = key_hash.isin(
        _find_hot_key_hashes(facts.select(key_hash.alias("key_hash")), n_partitions)
    )
    # The salt must be deterministic across task retries, which rules out random numbers and recomputed
    # doubles. It includes the input partition id so that even identical rows are distributed.
    exact_cols = [name for name, data_type in facts.dtypes if data_type in _EXACT_TYPES]
    salt = pmod(F.hash(spark_partition_id(), *exact_cols), lit(n_partitions))
    salted = facts.withColumn(_SALT, when(is_hot_key, salt).otherwise(0))
    replicated = lookup.withColumn(
        _SALT,
        explode(sequence(lit(0), when(is_hot_key, n_partitions - 1).otherwise(0))),
    )
    joined = salted.join(replicated, [*keys, _SALT], how).drop(_SALT)
    return joined.hint("rebalance", clustered_by) if clustered_by else joined


def prefilter(facts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``facts`` to ``keys_df`` if it can be broadcast; otherwise return ``facts`` unchanged.

    Use this before an aggregation whose result is later filtered to the same keys.
    """
    if not _fits_broadcast_limit(keys_df):
        return facts
    return facts.join(broadcast(keys_df), keys_df.columns, "left_semi").select(
        *facts.columns
    )


def split_join_candidates(
    facts: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts``, without shuffling it, into rows that may match ``keys_df`` and rows that cannot.

    Use this before a join with too many keys to broadcast, so that only the candidate rows are shuffled.
    A Bloom filter of the keys is broadcast instead. Its size is capped, so the false positive rate rises
    beyond a few million keys. ``keys_df`` is read several times and should be checkpointed.
    """
    if not _is_broadcast_enabled(keys_df) or _fits_broadcast_limit(keys_df):
        return facts, facts.limit(0)
    n_words = max(
        1,
        min(
            keys_df.count() // _KEYS_PER_WORD,
            MAX_BROADCAST_BYTES // (2 * _BYTES_PER_FIELD),
        ),
    )
    key_hash = _key_hash(facts, keys_df.columns)
    bit_positions = (
        shiftright("_hash", shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bit_masks)

    def with_bloom_columns(rows: DataFrame) -> DataFrame:
        word_index = shiftrightunsigned("_hash", _WORD_SHIFT) % n_words
        return rows.withColumn("_hash", key_hash).withColumns(
            {"_word": word_index, "_bits": key_mask}
        )

    bloom_filter = checkpoint(
        with_bloom_columns(keys_df).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    probed = with_bloom_columns(facts).join(broadcast(bloom_filter), "_word", "left")
    may_match = col("_set").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
    return probed.filter(may_match).select(*facts.columns), probed.filter(
        ~may_match
    ).select(*facts.columns)


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``facts`` so that both sides of the join hash identically."""
    return xxhash64(
        *(col(key).cast(facts.schema[key].dataType.simpleString()) for key in keys)
    )


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _fits_broadcast_limit(rows: DataFrame) -> bool:
    if not _is_broadcast_enabled(rows):
        return False
    row_bytes = lit(_BYTES_PER_FIELD * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _find_hot_key_hashes(hashes: DataFrame, n_partitions: int) -> list[int]:
    """Return the hashes of keys that would fill more than a quarter of an average partition.

    Counts are estimated from a sample. This only affects salting: missed keys are joined unsalted.
    """
    counts = hashes.sample(_SKEW_PROBE_SHARE, SEED).rollup("key_hash").count()
    top_counts = dict(counts.orderBy(desc("count")).limit(MAX_HOT_KEYS + 1).collect())
    sample_size = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if 4 * count * n_partitions > sample_size
    ]
