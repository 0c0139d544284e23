"""Deterministic pseudo-random values.

Each value is a function of the row key and a seed. Unlike ``rand``, it is stable across row
orderings, partitionings and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 42

# Multiplier and modulus of the Park-Miller "minimal standard" generator.
_MULTIPLIER = 48_271
_MODULUS = 2_147_483_647

_FRACTION_BITS = 40


def seeded_randint(key: Column, max_value: int, seed: int = SEED) -> Column:
    """Return an integer in [0, ``max_value``], evenly distributed over consecutive 64-bit keys."""
    state = pmod(pmod(key.cast("bigint"), _MODULUS) * _MULTIPLIER + seed, _MODULUS)
    return state % (max_value + 1)


def seeded_uniform(key: Column, salt: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1). Different salts produce independent values."""
    hashed = xxhash64(lit(salt), lit(seed), key)
    return shiftrightunsigned(hashed, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)
