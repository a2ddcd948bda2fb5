"""A seeded fair coin per row.

``rand(seed)`` depends on how rows fall into partitions, so a re-run with other
partitioning flips other coins.  Here the coin is a hash of the seed and a row
key: the same seed and key always give the same side, whatever the
partitioning, order or other rows, and different seeds give unrelated
labellings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two sides of the trust coin.
TRUST_LABELS = ("trusts", "distrusts")


def coin(seed: int, *keys: Column) -> Column:
    """True or false with probability 1/2 each, fixed by seed and keys."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(int(seed))), *[k.cast("string") for k in keys]), 256)
    # The first hex digit of a SHA-256 digest is uniform over 0-f.
    return F.substring(digest, 1, 1) < F.lit("8")


def trust_label(seed: int, *keys: Column) -> Column:
    return F.when(coin(seed, *keys), F.lit(TRUST_LABELS[0])).otherwise(F.lit(TRUST_LABELS[1]))
