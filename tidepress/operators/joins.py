"""Join helpers that decide whether to broadcast a table based on its measured size."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from tidepress.operators.skew import SALT, salt_hot_keys
from tidepress.session import get_broadcast_threshold, materialize

_FIXED_WIDTH = (BooleanType, DatetimeType, NumericType)
_BYTES_PER_FIELD = 8
_BLOOM_FILTER_WORDS = 3_000_000


class Lookup:
    """A lookup table with one row per key, materialized and sized once for joins to fact tables.

    If `is_small` is true, the lookup is broadcast to avoid shuffling the facts. Otherwise it uses
    a shuffle join with the fact table's hot keys salted.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows, self.is_small = _materialize_and_check_size(rows)
        self._keys = list(keys)

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join `facts` to the lookup. The join keys must have the same names on both sides.

        `how` is `left`, `inner`, `left_semi` or `left_anti`.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self._keys, how)
        facts, salted_lookup = salt_hot_keys(facts, self.rows, self._keys)
        return facts.join(salted_lookup, [*self._keys, SALT], how).drop(SALT)

    def fetch(self, facts: DataFrame) -> DataFrame:
        """Inner join a wide fact table with few matching rows. The join key types must match.

        If a shuffle is needed, a Bloom filter first drops most unmatched rows on the map side.
        """
        candidates = (
            facts
            if self.is_small
            else apply_bloom_filter(facts, self.rows, *self._keys)
        )
        return self.join(candidates, "inner")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it fits. Use for joins without hot keys."""
    materialized, is_small = _materialize_and_check_size(df)
    return F.broadcast(materialized) if is_small else materialized


def apply_bloom_filter(facts: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Filter `facts` to rows whose `keys` may be in `lookup`, without shuffling the facts.

    Builds and broadcasts a fixed-size Bloom filter of the lookup keys. The false positive rate
    is under 1% for ten million keys and rises beyond that.
    """
    hashed = F.xxhash64(*keys)
    word_index = F.pmod(hashed, F.lit(_BLOOM_FILTER_WORDS))
    mask = F.lit(0)
    for shift in (40, 48, 56):
        bit_index = F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return facts.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `df` and check that its uncompressed size is within the broadcast threshold."""
    row_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    observation = Observation()
    materialized = materialize(df.observe(observation, F.sum(row_bytes).alias("bytes")))
    return materialized, (observation.get["bytes"] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )
