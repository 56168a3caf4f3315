"""Jobs that audit, clean and scale the numeric columns of the flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from flowprofile.operators import statistics
from flowprofile.operators.columns import numeric_columns
from flowprofile.operators.covariance import compute_correlations
from flowprofile.operators.features import (
    Preprocessor,
    assemble_features,
    fit_features,
    screen_columns,
)
from flowprofile.operators.labels import drop_unlabelled
from flowprofile.sources.ledgers import ScalerStatsStore
from flowprofile.sources.store import Store
from flowprofile.sources.tables import read_flows


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each column is selected as a feature, with the reason for any exclusion."""
    return screen_columns(read_flows(spark, data_dir))


def column_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric non-ID column, including types not used as features."""
    flows = read_flows(spark, data_dir)
    numeric_cols = numeric_columns(
        flows, (NumericType,), exclude=["flow_id", "sensor_id"]
    )
    return statistics.compute_column_stats(flows, numeric_cols).withColumnRenamed(
        "feature", "column_name"
    )


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per label and feature, and report how zero-filling them shifts the mean."""
    flows = read_flows(spark, data_dir)
    return statistics.summarize_missing_values(flows, numeric_columns(flows))


def sensor_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features missing far more often on one sensor than on others; zero-filled, they can mimic real behaviour."""
    flows = read_flows(spark, data_dir)
    return statistics.find_missing_rate_outliers(
        flows, numeric_columns(flows), source="sensor_id"
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's 5th, 50th and 95th percentiles per label, since means mislead on heavy-tailed data."""
    flows = drop_unlabelled(read_flows(spark, data_dir))
    return statistics.approximate_quantiles(
        flows, numeric_columns(flows), {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations. Highly correlated features are double-counted in clustering."""
    flows = read_flows(spark, data_dir)
    feature_space = fit_features(flows)
    return compute_correlations(feature_space.locate(flows), feature_space)


def clean_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble a zero-filled feature vector for each flow.

    The feature names are stored both as a table and in the vector column's metadata.
    """
    flows = read_flows(spark, data_dir)
    feature_space = fit_features(flows)
    Store.at(spark, output_dir, "features").replace(
        {"names": feature_space.to_table(spark).drop("scale")}
    )
    return assemble_features(flows, feature_space.names, "flow_id", "label")


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each flow's scaled vector and label index. The scales and label mapping are stored for reuse on new data."""
    flows = read_flows(spark, data_dir)
    preprocessor = Preprocessor.fit(flows)
    Store.at(spark, output_dir, "preparation").replace(preprocessor.to_tables())
    return preprocessor.transform(flows, "flow_id")


def merge_scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge scaler statistics incrementally and return each feature's cumulative mean and scale per day.

    Completed days are loaded in one batch and the latest day in another, as in a nightly schedule.
    """
    flows = read_flows(spark, data_dir)
    received_day = col("received_at").cast("date")
    latest_day = flows.agg(F.max(received_day)).first()[0]
    stats_store = ScalerStatsStore(Store.at(spark, output_dir, "scale_ledger"))
    for batch in (
        flows.where(received_day < latest_day),
        flows.where(received_day == latest_day),
    ):
        stats_store.load(batch, numeric_columns(flows))
    return stats_store.scales()
