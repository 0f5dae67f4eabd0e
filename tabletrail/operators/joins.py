"""Join helpers for event tables whose join key is often null.

Most events carry no order id. In a left join, Spark hash-partitions the left side on the
key, and every null key hashes to the same partition, so one task would receive all of
them even though they can never match. Joining on (key, salt), where the salt spreads the
null-key rows and is 0 otherwise, keeps the same result and spreads those rows evenly.
Hot non-null keys are left to adaptive execution, which splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_SPREAD = 1024
_SALT = "__salt"


def left_join_spread_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           spread_on: Sequence[str]) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key``; null keys never match.

    ``spread_on`` names left columns that differ between rows (an event number, a time)
    and decide where null-key rows go.
    """
    salt = F.when(F.col(left_key).isNull(),
                  F.pmod(F.xxhash64(*[F.col(c) for c in spread_on]), F.lit(NULL_SPREAD))).otherwise(F.lit(0).cast("bigint"))
    lhs = left.withColumn(_SALT, salt)
    # Derived from the key rather than a literal, so the optimizer cannot fold it away and
    # drop the salt from the shuffle keys.
    rhs = right.withColumn("__rsalt", F.pmod(F.xxhash64(F.col(right_key)), F.lit(1)))
    cond = (lhs[left_key] == rhs[right_key]) & (lhs[_SALT] == rhs["__rsalt"])
    return lhs.join(rhs, cond, "left").drop(_SALT, "__rsalt")
