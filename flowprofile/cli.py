"""Command-line interface: analyse a Parquet flow table or CSV captures and write the report."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from flowprofile.analysis import (
    DEFAULT_ACTIONS,
    MODES,
    DEFAULT_LABELS,
    AnalysisResult,
    analyze_captures,
    analyze_parquet,
)
from flowprofile.operators.columns import clean_name
from flowprofile.sources.captures import PRESET_FEATURES, Captures
from flowprofile.sources.tables import collect_action_names

SESSION_SETTINGS = {
    "spark.app.name": "flowprofile",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # On very wide tables, skip whole-stage codegen when the generated method is too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one analysis and return the exit status: 0 on success and 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    )
    try:
        analysis = _run(spark, options)
        if analysis.has_profiles:
            _print_report(analysis)
    except (ValueError, AnalysisException) as error:
        log.error("Cannot analyse %s: %s", options.input, error)
        return 1
    except Exception:
        log.exception("The analysis of %s failed.", options.input)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowprofile", description="Profile the behaviours in labelled flows."
    )
    parser.add_argument(
        "--mode", choices=MODES, required=True, help="demo analyses 5%% of every label"
    )
    parser.add_argument("--input", required=True, help="a file, folder or glob")
    parser.add_argument(
        "--output", required=True, help="the folder that receives the report"
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        help="default: csv if the files end in .csv or .csv.gz",
    )
    parser.add_argument(
        "--analysis",
        choices=("auto", "preset"),
        help="auto finds the features and labels, preset uses fixed ones; default: preset for CSV",
    )
    parser.add_argument(
        "--key",
        nargs="+",
        type=clean_name,
        default=[],
        help="columns that identify a flow",
    )
    parser.add_argument(
        "--mitigations",
        help="a Parquet table whose action column lists what to recommend",
    )
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> AnalysisResult:
    is_csv = (
        options.format == "csv"
        if options.format
        else _is_csv_input(spark, options.input)
    )
    use_preset = options.analysis == "preset" if options.analysis else is_csv
    overrides = {
        "features": PRESET_FEATURES if use_preset else None,
        "labels": DEFAULT_LABELS if use_preset else None,
    }
    actions = (
        collect_action_names(spark.read.parquet(options.mitigations))
        if options.mitigations
        else DEFAULT_ACTIONS
    )
    if not is_csv:
        return analyze_parquet(
            spark,
            options.input,
            options.mode,
            options.output,
            actions,
            options.key,
            **overrides,
        )
    captures = Captures.from_csv(spark, options.input)
    analysis = analyze_captures(
        captures, options.mode, options.output, actions, **overrides
    )
    if captures.layouts.usable.isEmpty():
        raise ValueError(
            "No capture file has a label column and distinct column names."
        )
    return analysis


def _is_csv_input(spark: SparkSession, path: str) -> bool:
    return all(
        name.lower().endswith((".csv", ".csv.gz"))
        for name in spark.read.text(path).inputFiles()
    )


def _print_report(analysis: AnalysisResult) -> None:
    tables = analysis.tables
    fingerprints = tables["fingerprint_table"]
    sections = {
        "Summary": tables["summary"],
        "Recommended actions": tables["recommendation_table"],
        "Stability under noise": tables["stability"].select(
            "label", "profile_name", "score_text"
        ),
        "Fingerprints": fingerprints.select(
            "label", "display_name", fingerprints.colRegex("`text_.*`")
        ),
    }
    for title, table in sections.items():
        print(title)
        table.orderBy(1, 2).show(100, truncate=False)
