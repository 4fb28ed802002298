"""Seeded hashes that are deterministic across runs, engines and partitionings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

# A hash is the first 12 hex digits of the MD5 of its inputs joined by '||'.
# Its last four decimal digits are used to derive a ratio in [0, 1).
SEPARATOR = "||"
HEX_DIGITS = 12
RATIO_STEPS = 10_000


def stable_hash(seed: int, *columns: str | Column) -> Column:
    """Return a 48-bit hash of the seed and non-null columns. Not cryptographically secure."""
    hash_input = concat_ws(SEPARATOR, lit(str(seed)), *columns)
    return conv(substring(md5(hash_input), 1, HEX_DIGITS), 16, 10).cast("long")


def scale_hash_to_range(
    hash_value: Column, low: float = 0.0, high: float = 1.0
) -> Column:
    """Map a `stable_hash` uniformly onto the half-open interval [low, high)."""
    return low + hash_value % RATIO_STEPS / RATIO_STEPS * (high - low)
