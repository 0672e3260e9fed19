"""Feature hashing for movies, and deterministic sharding and sampling of ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FEATURE_COUNT = 10_000
MAX_FEATURE_COUNT = 2**31 - 1


def hash_bucket(movie_id_col: str, feature_count: int) -> Column:
    """Return the bucket that Spark ML's ``HashingTF`` assigns to a 64-bit movie id.

    Spark hashes 32-bit and 64-bit integers differently, so the id is cast to long first.
    """
    if not 1 <= feature_count <= MAX_FEATURE_COUNT:
        raise ValueError(
            f"feature count must be 1 to {MAX_FEATURE_COUNT}, not {feature_count}"
        )
    return F.pmod(F.hash(F.col(movie_id_col).cast("long")), F.lit(feature_count))


def hash_shard(key: Column | str, shard_count: Column | int) -> Column:
    """Map a key to a deterministic shard id from 0 to ``shard_count - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(shard_count)).cast("int")


def hash_uniform(key: Column | str, seed: int) -> Column:
    """Map a key to a uniform value in the open interval (0, 1), stable across task retries."""
    modulus = 1 << 52
    return (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(modulus)) + 0.5) / modulus
