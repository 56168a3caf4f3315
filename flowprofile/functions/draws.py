"""SQL expressions for deterministic, hash-based random numbers.

Each value depends only on the seed, salt and key, so it is unaffected by row order, partitioning
or task retries. Different salts produce independent random streams.
"""

from __future__ import annotations

from flowprofile.functions.sql import double_literal, text_literal

SEED = 42


def random_long(seed: int, salt: str, *key: str) -> str:
    """Return SQL for a uniformly distributed long."""
    return f"xxhash64({int(seed)}L, {text_literal(salt)}, {', '.join(key)})"


def uniform(seed: int, salt: str, *key: str) -> str:
    """Return SQL for a uniform sample from the open interval (0, 1)."""
    return _to_unit_interval(
        f"shiftrightunsigned({random_long(seed, salt, *key)}, 12)", 52
    )


def standard_normals(seed_expr: str, n: int) -> list[str]:
    """Return SQL for ``n`` independent standard normal samples from one ``random_long``, using Box-Muller."""
    samples = []
    for pair_start in range(0, n, 2):
        pair_hash = f"xxhash64({pair_start}, {seed_expr})"
        radius = f"sqrt(-2D * ln({_to_unit_interval(f'shiftrightunsigned({pair_hash}, 32)', 32)}))"
        angle = f"2D * pi() * {_to_unit_interval(f'({pair_hash} & {2**32 - 1}L)', 32)}"
        samples += [f"{radius} * cos({angle})", f"{radius} * sin({angle})"]
    return samples[:n]


def _to_unit_interval(int_expr: str, num_bits: int) -> str:
    return f"(({int_expr} + 0.5D) * {double_literal(2.0**-num_bits)})"
