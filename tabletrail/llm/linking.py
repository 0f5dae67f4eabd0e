"""Comparing all rows of a group in blocks, and joining what was linked."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(items: DataFrame, group: list[str], key: str, block_rows: int) -> DataFrame:
    """Send every row to each pair of blocks that has to see it.

    The rows of a group are dealt into blocks of about ``block_rows``. The result has the columns
    ``block``, ``block_a`` and ``block_b`` added; rows that share the group and the last two meet,
    so any two rows of a group meet, and no task gets more than two blocks.
    """
    sizes = items.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    dealt = items.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("block_a", F.least("block", "other")).withColumn("block_b", F.greatest("block", "other"))
            .drop("blocks", "other"))


class Groups:
    """Sets of positions 0 to n - 1 that grow together as links arrive."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def join(self, members: np.ndarray) -> None:
        """Put the given positions and everything joined to them into one set."""
        found = np.unique(self.label[members])
        if len(found) > 1:
            self.label[np.isin(self.label, found)] = found[0]
