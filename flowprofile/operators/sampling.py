"""Sampling for demo mode (5% of each label) and decision tree training (10% of all rows).

With a key, sampling depends only on the seed and that key: duplicate rows are kept or dropped together,
regardless of row order and partitioning. Without a key, each row is sampled independently, and the
sample is reproducible as long as the input is read the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from flowprofile.functions.draws import SEED, uniform
from flowprofile.functions.sql import double_literal, quoted
from flowprofile.operators.statistics import summarize

DEMO_SAMPLE_FRACTION = 0.05
TRAINING_SAMPLE_FRACTION = 0.1


def in_demo_sample(
    key_cols: Sequence[str] = (),
    fraction: float | Column = DEMO_SAMPLE_FRACTION,
    seed: int = SEED,
) -> Column:
    return _uniform_hash("demo", key_cols, seed) < fraction


def in_training_sample(
    key_cols: Sequence[str] = (),
    fraction: float = TRAINING_SAMPLE_FRACTION,
    seed: int = SEED,
) -> Column:
    return _uniform_hash("training", key_cols, seed) < fraction


def sample_rows(
    flows: DataFrame,
    key_cols: Sequence[str] = (),
    fraction: float = TRAINING_SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return the training sample, which is independent of the demo sample even with the same seed."""
    return flows.where(in_training_sample(key_cols, fraction, seed))


def stratified_sample(
    flows: DataFrame,
    key_cols: Sequence[str] = (),
    fraction: float = DEMO_SAMPLE_FRACTION,
    seed: int = SEED,
    overrides: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Sample each label at its fraction in ``overrides``, defaulting to ``fraction``."""
    return flows.where(
        in_demo_sample(key_cols, _label_fraction(fraction, overrides), seed)
    )


def get_strata_fractions(
    flows: DataFrame,
    fraction: float = DEMO_SAMPLE_FRACTION,
    overrides: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Return the sampling fraction that ``stratified_sample`` uses for each label, including null."""
    return (
        flows.select("label")
        .distinct()
        .withColumn("fraction", _label_fraction(fraction, overrides))
    )


def compute_sampling_error(
    flows: DataFrame,
    features: Sequence[str],
    fraction: float = DEMO_SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compute per-label feature means on the full data and on a demo sample, with the expected standard error."""
    aggregations = {
        "flow_count": "count(*)",
        "sample_flows": "count_if(_sampled)",
        "full_mean": "avg({filled})",
        "sample_mean": "avg({filled}) FILTER (WHERE _sampled)",
        "standard_error": f"stddev_pop({{filled}}) / sqrt({double_literal(fraction)} * count(*))",
    }
    flagged_flows = flows.select(
        "label",
        *map(quoted, features),
        in_demo_sample((), fraction, seed).alias("_sampled"),
    )
    return summarize(flagged_flows, features, aggregations, by=["label"])


def _uniform_hash(salt: str, key_cols: Sequence[str], seed: int) -> Column:
    hash_inputs = [quoted(name) for name in key_cols] or [f"rand({int(seed)})"]
    return expr(uniform(seed, salt, *hash_inputs))


def _label_fraction(
    default: float, overrides: Mapping[str | None, float] | None
) -> Column:
    fraction = lit(float(default))
    for label, override in (overrides or {}).items():
        fraction = when(col("label").eqNullSafe(label), float(override)).otherwise(
            fraction
        )
    return fraction
