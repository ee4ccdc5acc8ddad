"""Seeded hashing of row keys, for sampling that is deterministic regardless of partitioning and task retries."""

from funnelcast.functions.sql import quote_identifier
from funnelcast.schema import KEY, SEED

NUM_FOLDS = 5


def keyed_hash(salt: str, key: str = KEY, seed: int = SEED) -> str:
    """Compute the MD5 hex digest of ``<seed>:<salt>:<key>``. Different salts give independent hashes."""
    return f"md5(concat('{int(seed)}:{salt}:', coalesce(CAST({quote_identifier(key)} AS STRING), '')))"


def assign_fold(key: str = KEY, folds: int = NUM_FOLDS, seed: int = SEED) -> str:
    """Assign each row a fold from 0 to ``folds - 1`` by hashing its key."""
    hash_value = (
        f"CAST(conv(substr({keyed_hash('fold', key, seed)}, 1, 8), 16, 10) AS BIGINT)"
    )
    return f"CAST({hash_value} % {int(folds)} AS INT)"
