"""Join keys that keep null keys from piling into one task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null keys are spread over this many distinct never-matching values.
NULL_KEY_SPREAD = 1024

# Real keys never start with this character, so a spread key matches nothing.
_NULL_MARK = "\u0000"


def spread_null_key(key: Column, *salt: Column, spread: int = NULL_KEY_SPREAD) -> Column:
    """``key``, or for a null key a never-matching value derived from ``salt``.

    A null key never matches in an equi-join, but hash partitioning still sends every
    null-keyed row to the same task. For an outer join, this key spreads those rows
    over ``spread`` tasks deterministically (a hash of the row), so a retried task
    sends them to the same place.
    """
    hashed = F.pmod(F.xxhash64(*salt), F.lit(spread)).cast("string")
    return F.when(key.isNull(), F.concat(F.lit(_NULL_MARK), hashed)).otherwise(key)
