"""Deterministic sampling based on a hash of a seed and the row's keys.

``rand()`` changes with partitioning and with task retries. A hash does not, so samples are
reproducible across reruns, resumed runs and clusters.
"""

from __future__ import annotations

DEFAULT_SEED = 42
HASH_RANGE = 2**32


def draw(seed: int, salt: str, *keys: str) -> str:
    """Build SQL for a uniform integer below ``HASH_RANGE``: the first 32 bits of the MD5 of ``seed:salt:keys``."""
    hash_input = f"concat_ws(':', '{seed}', '{salt}', {', '.join(f'string({key})' for key in keys)})"
    return f"bigint(conv(substr(md5({hash_input}), 1, 8), 16, 10))"


def is_sampled(fraction: float, seed: int, salt: str, *keys: str) -> str:
    """Build a SQL predicate that samples each key independently with probability ``fraction``."""
    return f"{draw(seed, salt, *keys)} < {fraction * HASH_RANGE}D"


def random_bucket(n_buckets: int, seed: int, salt: str, *keys: str) -> str:
    """Build SQL that hashes the keys uniformly into ``n_buckets`` buckets, numbered from 0."""
    return f"int({n_buckets} * {draw(seed, salt, *keys)} div {HASH_RANGE})"
