"""Repeatable train/test split decided by a seed and each row's key alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MODULUS = 2_147_483_647


def unit_hash(seed: int, *keys: str) -> Column:
    """A value in [0, 1) from the seed and the key columns, stable across runs
    and partitionings."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]),
                  F.lit(_MODULUS)) / F.lit(float(_MODULUS))


def seeded_split(rows: DataFrame, keys: list[str], seed: int = 13,
                 fraction: float = 0.6) -> DataFrame:
    """Add ``side``: 'train' for about ``fraction`` of the rows, else 'test'."""
    side = F.when(unit_hash(seed, *keys) < fraction, F.lit("train")).otherwise(F.lit("test"))
    return rows.withColumn("side", side)
