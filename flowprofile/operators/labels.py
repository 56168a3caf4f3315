"""Count traffic labels and select which ones to profile. Labels are compared by exact string match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    when,
)

from flowprofile.functions.text import is_benign, contains_benign
from flowprofile.operators.relational import add_row_numbers, top_n_per_group
from flowprofile.runtime import create_local_df, materialize_with_metric

MIN_SUPPORT = 3
TOP_N_LABELS = 6


def drop_unlabelled(flows: DataFrame) -> DataFrame:
    return flows.where("label IS NOT NULL")


def filter_labels(flows: DataFrame, labels: Sequence[str]) -> DataFrame:
    return flows.where(col("label").isin(list(labels)))


def exclude_benign(df: DataFrame, column: str = "label") -> DataFrame:
    """Keep rows whose label or profile key is non-null and does not contain 'benign'."""
    return df.where(~contains_benign(column))


def count_labels(flows: DataFrame) -> DataFrame:
    return flows.groupBy("label").agg(count("*").alias("flow_count"))


def summarize_labels(flows: DataFrame, min_rows: int = MIN_SUPPORT) -> DataFrame:
    """Return each label's flow count, share and index, and whether it has enough rows to profile."""
    order_cols = [isnull("label"), desc("flow_count"), "label"]
    indexed = add_row_numbers(count_labels(flows), order_cols, "label_idx")
    has_label = isnotnull("label")
    return indexed.select(
        "label",
        "flow_count",
        (col("flow_count") / indexed.agg(F.sum("flow_count")).scalar()).alias("share"),
        when(has_label, col("label_idx")).alias("label_idx"),
        (has_label & (col("flow_count") >= min_rows)).alias("can_profile"),
    )


def top_attack_labels(
    flows: DataFrame, n: int = TOP_N_LABELS, pool_size: int | None = None
) -> DataFrame:
    """Rank the top ``n`` of the ``pool_size`` most frequent labels, excluding those that match ``is_benign``.

    The default of ``n + 1`` allows for one benign label, so a second spelling of it displaces an attack label.
    """
    attack_counts = _top_attack_counts(
        count_labels(flows), n, n + 1 if pool_size is None else pool_size
    )
    ranked = [(rank, *entry) for rank, entry in enumerate(attack_counts.items(), 1)]
    return create_local_df(
        flows.sparkSession, ranked, "rank int, label string, flow_count bigint"
    )


@dataclass(frozen=True)
class LabelSelection:
    """Row counts for ``profiled`` labels and labels ``skipped`` as too small, plus the total number of ``records``."""

    profiled: dict[str, int]
    skipped: dict[str, int]
    records: int


def select_labels(
    flows: DataFrame,
    labels: Sequence[str] | None = None,
    n: int = TOP_N_LABELS,
    min_rows: int = MIN_SUPPORT,
) -> LabelSelection:
    """Split ``labels`` (by default the ``top_attack_labels``) into profiled and skipped labels in a single scan."""
    counts, total_rows = materialize_with_metric(
        count_labels(flows), F.sum("flow_count")
    )
    if labels is None:
        sizes = _top_attack_counts(counts, n, n + 1)
    else:
        sizes = dict.fromkeys(labels, 0) | dict(filter_labels(counts, labels).collect())
    profiled = {label: size for label, size in sizes.items() if size >= min_rows}
    return LabelSelection(
        profiled,
        {label: size for label, size in sizes.items() if size < min_rows},
        total_rows or 0,
    )


def select_attack_labels(
    flows: DataFrame, n: int = TOP_N_LABELS, min_rows: int = MIN_SUPPORT
) -> list[str]:
    """Return the attack labels selected for automatic profiling."""
    return list(select_labels(flows, None, n, min_rows).profiled)


def get_supported_label_counts(
    flows: DataFrame, labels: Sequence[str], min_rows: int = MIN_SUPPORT
) -> dict[str, int]:
    """Return row counts for the given labels that have at least ``min_rows`` rows."""
    counts = count_labels(filter_labels(flows, labels)).where(
        col("flow_count") >= min_rows
    )
    return dict(sorted(counts.collect()))


def filter_by_min_support(
    flows: DataFrame, labels: Sequence[str], min_rows: int = MIN_SUPPORT
) -> DataFrame:
    """Keep flows of the given labels with at least ``min_rows`` rows, adding the label's count as ``label_flows``."""
    counts = get_supported_label_counts(flows, labels, min_rows)
    counts_df = create_local_df(
        flows.sparkSession, counts.items(), "label string, label_flows bigint"
    )
    return filter_labels(flows, list(counts)).join(broadcast(counts_df), "label")


def attack_labels_by_target(flows: DataFrame, n: int = TOP_N_LABELS) -> DataFrame:
    """Return each destination IP's top ``n`` attack labels, with distinct source counts and share of its attack flows."""
    counts = (
        exclude_benign(flows)
        .where("dst_ip IS NOT NULL")
        .groupBy("dst_ip", "label")
        .agg(count("*").alias("flow_count"), count_distinct("src_ip").alias("sources"))
        .withColumn(
            "share",
            col("flow_count") / F.sum("flow_count").over(Window.partitionBy("dst_ip")),
        )
    )
    ranked = top_n_per_group(counts, ["dst_ip"], [desc("flow_count"), "label"], n)
    return ranked.select("dst_ip", "rank", "label", "flow_count", "sources", "share")


def _top_attack_counts(counts: DataFrame, n: int, pool_size: int) -> dict[str, int]:
    flagged = drop_unlabelled(counts).withColumn("benign", is_benign("label"))
    top_rows = flagged.orderBy(desc("flow_count"), "label").take(pool_size)
    return dict([(row.label, row.flow_count) for row in top_rows if not row.benign][:n])
