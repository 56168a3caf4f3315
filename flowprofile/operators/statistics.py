"""Descriptive statistics for many columns at once, returned in long format with one row per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from flowprofile.functions.sql import (
    double_literal,
    finite_or_null,
    quoted,
    text_literal,
    zero_filled,
)
from flowprofile.runtime import materialize

# Beyond this many aggregates a stage falls out of whole-stage code generation and runs far slower.
_AGGREGATES_PER_SCAN = 48

# A KLL sketch of this size has a normalized rank error below 0.3% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 1024


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column, with the ``by`` columns, ``feature`` and the named metrics.

    Each metric is a SQL aggregate template over ``{value}`` (the column as a double), ``{finite}`` (null
    unless finite) or ``{filled}`` (0 unless finite). Wide tables are aggregated in batches of columns, one
    scan per batch. With a columnar source, each value is still read only once.
    """
    dtypes = dict(df.dtypes)

    def build_summary_sql(name: str, value_sql: str) -> str:
        data_type = dtypes.get(name, "double")
        placeholders = {
            "value": f"double({value_sql})",
            "finite": finite_or_null(value_sql, data_type),
            "filled": zero_filled(value_sql, data_type),
        }
        fields = [
            f"{template.format(**placeholders)} AS {metric}"
            for metric, template in metrics.items()
        ]
        return f"struct({text_literal(name)} AS feature, {', '.join(fields)})"

    def aggregate_batch(batch_exprs: Sequence[str]) -> DataFrame:
        aggregated_df = df.groupBy(*by).agg(
            expr(f"array({', '.join(batch_exprs)}) AS _summaries")
        )
        return aggregated_df.selectExpr(*by, "inline(_summaries)")

    if not columns:
        return aggregate_batch([build_summary_sql("", "0D")]).limit(0)
    exprs = [build_summary_sql(name, quoted(name)) for name in columns]
    aggregates_per_column = sum(template.count("{") for template in metrics.values())
    batch_size = max(1, _AGGREGATES_PER_SCAN // max(aggregates_per_column, 1))
    return reduce(
        DataFrame.union,
        [
            aggregate_batch(exprs[i : i + batch_size])
            for i in range(0, len(exprs), batch_size)
        ],
    )


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, population standard deviation, min and max of each column's finite values."""
    stats_df = summarize(
        df,
        columns,
        {
            "finite_values": "count({finite})",
            "mean": "avg({finite})",
            "deviation": "stddev_pop({finite})",
            "minimum": "min({finite})",
            "maximum": "max({finite})",
        },
    )
    # Merging partial variances can leave a small floating-point error for constant columns.
    return stats_df.withColumn(
        "deviation", expr("IF(minimum = maximum, 0D, deviation)")
    )


def summarize_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ("label",)
) -> DataFrame:
    """Count each column's null, NaN and infinite values, and compute its mean before and after zero-filling."""
    metrics = {
        "flow_count": "count(*)",
        "present": "count({value})",
        "nan_count": "count_if(isnan({value}))",
        "finite_count": "count({finite})",
        "finite_sum": "sum({filled})",
    }
    return summarize(df, columns, metrics, by).selectExpr(
        *by,
        "feature",
        "flow_count",
        "flow_count - present AS null_count",
        "nan_count",
        "present - nan_count - finite_count AS infinite_count",
        "try_divide(finite_sum, finite_count) AS finite_mean",
        "try_divide(finite_sum, flow_count) AS filled_mean",
    )


def find_missing_rate_outliers(
    df: DataFrame, columns: Sequence[str], source: str, margin: float = 0.5
) -> DataFrame:
    """Find each ``source`` and column whose missing rate exceeds the other sources' by more than ``margin``."""
    counts_df = summarize(
        df,
        columns,
        {"flow_count": "count(*)", "missing": "count(*) - count({finite})"},
        [source],
    )
    counts_df = materialize(counts_df)
    # One row per feature, so the totals are small enough to broadcast.
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("flow_count").alias("all_flows"), F.sum("missing").alias("all_missing")
    )
    rates_df = counts_df.join(broadcast(totals_df), "feature").selectExpr(
        source,
        "feature",
        "flow_count",
        "missing / flow_count AS missing_share",
        "try_divide(all_missing - missing, all_flows - flow_count) AS others_missing_share",
    )
    return rates_df.where(col("missing_share") > col("others_missing_share") + margin)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = ("label",),
) -> DataFrame:
    """Estimate the named quantiles of each zero-filled column using mergeable, bounded-size KLL sketches."""
    ranks = ", ".join(map(double_literal, quantiles.values()))
    sketch = f"kll_sketch_agg_double({{filled}}, {_QUANTILE_SKETCH_SIZE})"
    metrics = {
        "flow_count": "count(*)",
        "found": f"kll_sketch_get_quantile_double({sketch}, array({ranks}))",
    }
    return summarize(df, columns, metrics, by).selectExpr(
        *by,
        "feature",
        "flow_count",
        *[f"found[{i}] AS {name}" for i, name in enumerate(quantiles)],
    )


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute partial statistics of the zero-filled columns that can be merged without rescanning the data."""
    metrics = {
        "flow_count": "count(*)",
        "mean": "avg({filled})",
        "variance": "var_pop({filled})",
        "minimum": "min({filled})",
        "maximum": "max({filled})",
    }
    return summarize(df, columns, metrics, by)


def compute_cumulative_scaler_stats(
    moments_df: DataFrame, period: str, part: str
) -> DataFrame:
    """Compute each feature's cumulative count, mean and sample standard deviation at the end of each period.

    ``moments_df`` is the output of ``compute_moments`` grouped by ``period`` and ``part``. Its rows are merged
    with the pairwise update of Chan, Golub and LeVeque, which avoids the catastrophic cancellation of the
    sum-of-squares formula.
    """
    prior_window = f"OVER (PARTITION BY feature ORDER BY {period}, {part} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cumulative_window = f"OVER (PARTITION BY feature ORDER BY {period})"
    prior_totals_df = moments_df.selectExpr(
        "*",
        f"sum(flow_count) {prior_window} AS count_before",
        f"sum(flow_count * mean) {prior_window} AS sum_before",
    )
    correction_sql = "pow(mean - sum_before / count_before, 2) * count_before / (count_before + flow_count)"
    cumulative_df = prior_totals_df.selectExpr(
        period,
        "feature",
        f"sum(flow_count) {cumulative_window} AS n",
        f"sum(flow_count * mean) {cumulative_window} AS total",
        f"sum(flow_count * (variance + coalesce({correction_sql}, 0D))) {cumulative_window} AS squares",
        f"min(minimum) {cumulative_window} < max(maximum) {cumulative_window} AS varies",
    )
    return cumulative_df.distinct().selectExpr(
        period,
        "feature",
        "n AS flow_count",
        "total / n AS mean",
        "CASE WHEN varies THEN sqrt(squares / (n - 1)) WHEN n > 1 THEN 0D END AS scale",
    )
