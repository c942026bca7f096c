"""A join that spreads few distinct keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, on: str, *, how: str = "inner", salt_buckets: int = 64) -> DataFrame:
    """Join a large side to a small one on a key with few distinct values.

    ``big`` gets a salt from a hash of its own row and ``small`` every salt
    value, so each key is spread over ``salt_buckets`` tasks instead of one
    wherever Spark shuffles the join.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
    return salted_big.join(salted_small, on=[on, "_salt"], how=how).drop("_salt")
