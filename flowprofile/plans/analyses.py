"""End-to-end analysis jobs, from raw flows to a saved report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowprofile.analysis import (
    DEFAULT_LABELS,
    analyze,
    analyze_captures,
    analyze_parquet,
    prepare_flows,
)
from flowprofile.functions.text import profile_key
from flowprofile.operators.columns import numeric_columns
from flowprofile.operators.labels import MIN_SUPPORT
from flowprofile.operators.reports import (
    format_key_features,
    build_report_lines,
    format_skipped_labels,
)
from flowprofile.operators.trees import fit_label_tree
from flowprofile.plans.inputs import FLOW_KEY
from flowprofile.runtime import run_concurrently, create_local_df
from flowprofile.sources.captures import PRESET_FEATURES, Captures
from flowprofile.sources.store import Store
from flowprofile.sources.tables import read_actions, read_flows, read_table, table_path


def auto_analysis_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features, profile the top attack labels and write the report. Return one row per profile."""
    return _run_auto_analysis(spark, data_dir, "full", output_dir)


def auto_analysis_demo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the automatic analysis on a 5% sample of each label, for a quick preview of every stage."""
    return _run_auto_analysis(spark, data_dir, "demo", output_dir).drop("centre")


def preset_analysis_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the ATTACK and BENIGN rows of the CSV captures on three fixed features and write the report."""
    return _run_preset_analysis(spark, data_dir, "full", output_dir)


def preset_analysis_demo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the preset analysis on a 5% sample of the rows."""
    return _run_preset_analysis(spark, data_dir, "demo", output_dir)


def outcome_driven_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the automatic analysis with recommendations learned from the responses to each profile's flows.

    Returns one row per attack profile and rank. ``observed`` and ``response_count`` are the evidence for
    the action, and ``basis`` is 'priors' for profiles with no responses.
    """
    path = table_path(data_dir, "flows")
    responses_df = read_table(spark, data_dir, "responses")
    actions = read_actions(spark, data_dir)
    analysis = analyze_parquet(
        spark, path, "full", output_dir, actions, FLOW_KEY, responses=responses_df
    )
    join_keys = ["label", "profile_id"]
    profiles_df = analysis.tables["centres"].select(
        *join_keys, profile_key(), "flow_count"
    )
    profiles_df = profiles_df.join(
        analysis.tables["stability"].select(*join_keys, "stability_pct"), join_keys
    )
    return profiles_df.join(analysis.tables["recommendations"], "profile_key")


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the automatic analysis, write its report and read it back with one row per line.

    If no label can be profiled, only the skipped-label messages are written and returned.
    """
    flows_df = prepare_flows(read_flows(spark, data_dir), "full", FLOW_KEY)
    analysis = analyze(flows_df, "full", read_actions(spark, data_dir), FLOW_KEY)
    with Store.at(spark, output_dir, "report").new_version() as report:
        if analysis.has_profiles:
            report.write_all(analysis.tables, by_label=["projection"])
            report.write("lines", build_report_lines(report.read))
        else:
            report.write("skipped_labels", analysis.tables["skipped_labels"])
            report.write("lines", format_skipped_labels(report.read("skipped_labels")))
    return report.read("lines")


def skipped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a preset analysis would skip ATTACK or BENIGN for low support, per capture file and overall."""
    return Captures.from_tables(spark, data_dir).label_support(
        DEFAULT_LABELS, MIN_SUPPORT
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records processed and the three most important features for each mode."""
    flows_df = read_flows(spark, data_dir)

    def summarize_mode(mode: str) -> tuple[int, str]:
        prepared_df = prepare_flows(flows_df, mode, FLOW_KEY)
        tree = fit_label_tree(prepared_df, numeric_columns(prepared_df), FLOW_KEY)
        return prepared_df.count(), format_key_features(
            [name for name, _ in tree.importances()]
        )

    full, demo = run_concurrently(
        spark, partial(summarize_mode, "full"), partial(summarize_mode, "demo")
    )
    return create_local_df(
        spark,
        [("Full", full[0], *full), ("Demo", full[0], *demo)],
        "mode string, input_records bigint, records_processed bigint, key_features string",
    )


def _run_auto_analysis(
    spark: SparkSession, data_dir: str, mode: str, output_dir: str | None
) -> DataFrame:
    actions = read_actions(spark, data_dir)
    return analyze_parquet(
        spark, table_path(data_dir, "flows"), mode, output_dir, actions, FLOW_KEY
    ).overview()


def _run_preset_analysis(
    spark: SparkSession, data_dir: str, mode: str, output_dir: str | None
) -> DataFrame:
    captures = Captures.from_tables(spark, data_dir)
    overview_df = analyze_captures(
        captures, mode, output_dir, read_actions(spark, data_dir)
    ).overview()
    mean_exprs = [f"means[{i}] AS {name}" for i, name in enumerate(PRESET_FEATURES)]
    return overview_df.selectExpr(
        "label",
        "profile_id",
        "flow_count",
        "label_flows",
        *mean_exprs,
        "stability_pct",
        "actions",
    )
