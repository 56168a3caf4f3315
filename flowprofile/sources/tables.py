"""Schemas and readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowprofile.operators.columns import normalize_columns, resolve_label
from flowprofile.runtime import collect_bounded

# Features that analysts use to define signatures, in the signature table's column order.
SIGNATURE_FEATURES = (
    "destination_port",
    "flow_duration",
    "total_fwd_packets",
    "fwd_packet_length_mean",
    "bwd_packet_length_mean",
    "flow_bytes_s",
    "flow_iat_mean",
    "init_fwd_win_bytes",
)

# Columns that jobs reference by name. Flow tables have additional feature columns that vary by flow meter.
SCHEMAS = {
    "flows": """
        flow_id bigint, sensor_id bigint, started_at timestamp_ntz, received_at timestamp_ntz,
        src_ip string, dst_ip string, destination_port int, flow_duration int, total_fwd_packets int,
        fwd_packet_length_mean double, bwd_packet_length_mean double, flow_bytes_s double,
        flow_iat_mean double, init_fwd_win_bytes int, payload_hint string, label string""",
    "capture_files": "file_id bigint, file_name string, header_line string",
    "capture_lines": "file_id bigint, line_no bigint, line_text string",
    "signatures": "label string, profile_id int, "
    + ", ".join(f"{feature} double" for feature in SIGNATURE_FEATURES),
    "mitigations": "action string",
    "ratings": "rating_id bigint, profile_key string, action string, effectiveness double, rated_at timestamp_ntz",
    "responses": "response_id bigint, flow_id bigint, action string, effectiveness double, applied_at timestamp_ntz",
}

MAX_ACTIONS = 1_000


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema inferred from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_flows_parquet(
    spark: SparkSession, path: str, label_column: str = "label"
) -> DataFrame:
    """Read a flow table with its stored schema and normalize the column names. A label column is required."""
    return resolve_label(normalize_columns(spark.read.parquet(path)), label_column)


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow table in ``data_dir``, including all feature columns."""
    return read_flows_parquet(spark, table_path(data_dir, "flows"))


def collect_action_names(mitigations: DataFrame) -> list[str]:
    """Return the sorted, distinct action names. The list is small enough to inline in plans, avoiding a join."""
    rows = collect_bounded(
        mitigations.select("action").dropna(), MAX_ACTIONS, "mitigation actions"
    )
    return sorted({row.action for row in rows})


def read_actions(spark: SparkSession, data_dir: str) -> list[str]:
    return collect_action_names(read_table(spark, data_dir, "mitigations"))
