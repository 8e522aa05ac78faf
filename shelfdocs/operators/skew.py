"""Join helpers for skewed keys and size-checked broadcasts.

Store numbers are heavily skewed (one store can hold a large share of all
documents), so joins on store split hot keys across tasks: rows of a hot key on
the larger side get a salt, and the smaller side's rows for that key are copied
once per salt value. Only the hot keys pay for the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when one side holds at least this many rows for it.
DEFAULT_HOT_ROWS = 2_000_000


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int) -> list[tuple]:
    """Keys with at least ``hot_rows`` rows: at most one for every ``hot_rows`` rows of ``df``."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    counts = (df.where(not_null)
              .groupBy(*keys).count()
              .where(F.col("count") >= hot_rows))
    return [tuple(r[k] for k in keys) for r in counts.collect()]


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                salt_buckets: int = 64, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, splitting hot keys of ``big`` into
    ``salt_buckets`` tasks. Results equal a plain join on ``keys``."""
    hot = hot_keys(big, keys, hot_rows)
    if not hot:
        return big.join(small, keys, how)
    if len(keys) == 1:
        is_hot = F.col(keys[0]).isin([h[0] for h in hot])
    else:
        is_hot = F.struct(*keys).isin([F.struct(*[F.lit(v) for v in h]) for h in hot])
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.withColumn("__salt", F.when(is_hot, F.pmod(row_hash, F.lit(salt_buckets))).otherwise(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("__salt", F.explode(copies))
    return salted_big.join(salted_small, keys + ["__salt"], how).drop("__salt")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows; otherwise leave
    it to a shuffle join (with adaptive execution re-planning from runtime sizes)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
