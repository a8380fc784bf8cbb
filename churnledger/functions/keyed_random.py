"""Deterministic, hash-based random sampling.

``rand(seed)`` depends on partitioning and row order, so it can change when a stage is retried.
These functions hash a 64-bit key together with a salt instead. Samples with the same key and
different salts are independent.
"""

import math
from functools import reduce
from itertools import count
from operator import mul

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, log, shiftrightunsigned, when, xxhash64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_UNIFORM_BITS = 52
_TAIL_PROBABILITY_CUTOFF = 2.0**-_UNIFORM_BITS


def random_key(seed: int, *id_columns: Column | str) -> Column:
    """Hash the seed and ID columns into a well-mixed 64-bit key. Sorting by it randomizes the row order."""
    return xxhash64(lit(seed), *id_columns)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 keys, for hashing and sampling inside a task."""
    mixed = (keys ^ (keys >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def uniform(key: Column, salt: str) -> Column:
    """Sample uniformly from the open interval (0, 1), so that the logarithm is always finite."""
    bits = shiftrightunsigned(xxhash64(key, lit(salt)), 64 - _UNIFORM_BITS)
    return (bits + 0.5) / 2.0**_UNIFORM_BITS


def gamma(key: Column, salt: str, shape: int) -> Column:
    """Sample from Gamma(shape, 1) for a small integer shape by summing ``shape`` unit exponentials."""
    return -log(reduce(mul, (uniform(key, f"{salt}/{term}") for term in range(shape))))


def sample_beta(key: Column, salt: str, a: int, b: int) -> Column:
    """Sample from Beta(a, b) for small integer shapes, as X / (X + Y) for gamma samples X and Y."""
    return 1 / (1 + gamma(key, f"{salt}/b", b) / gamma(key, f"{salt}/a", a))


def poisson_quantile(probability: Column, mean: float) -> Column:
    """Evaluate the Poisson inverse CDF for a small mean. A uniform input gives a Poisson sample."""
    pmf = cdf = math.exp(-mean)
    quantile = when(probability < cdf, 0)
    for value in count(1):
        pmf *= mean / value
        if value > mean and pmf < _TAIL_PROBABILITY_CUTOFF:
            return quantile.otherwise(value).cast("bigint")
        cdf += pmf
        quantile = quantile.when(probability < cdf, value)
