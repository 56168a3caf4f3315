"""Test cleaning, scaling and report formatting on tables small enough to verify by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler

from flowprofile.operators import columns, features, labels, reports
from flowprofile.plans import preparation, scoring, scoring_sql
from flowprofile.runtime import create_local_df
from flowprofile.sources.store import Store
from flowprofile.sources.tables import SIGNATURE_FEATURES, read_flows
from tests import brute
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.tables import INF, NAN


@pytest.fixture
def dirty(spark):
    rows = [
        ("a", 1, 5, 5.0, INF, 3_000_000_000, 1.5),
        ("a", 2, None, NAN, None, 1, -INF),
        (None, 3, 5, 5.0, -INF, 2, 4.5),
    ]
    return create_local_df(
        spark,
        rows,
        "label string, x int, gap int, nan double, void double, wide long, rate double",
    )


def test_columns_are_screened_before_imputation(dirty):
    assert collect_rows(features.screen_columns(dirty)) == [
        ("x", "kept", 0),
        ("gap", "constant", None),
        ("nan", "kept", 1),
        ("void", "no_values", None),
        ("wide", "wrong_type", None),
        ("rate", "kept", 2),
    ]


def test_fill_missing_preserves_dtypes(dirty):
    filled_df = features.fill_missing(dirty, ["gap", "nan", "rate"])
    assert filled_df.dtypes == dirty.dtypes
    assert collect_rows(filled_df.select("gap", "nan", "rate")) == [
        (5, 5.0, 1.5),
        (0, 0.0, 0.0),
        (5, 5.0, 4.5),
    ]


def test_constant_columns_have_zero_scale_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "0.1D AS tenth", "double(NULL) AS absent"
    )
    assert features.fit_scales(df, ["tenth", "absent"]).scales == (0.0, 0.0)


def test_preprocessor_matches_mllib_pipeline(spark, tiny):
    flows_df = labels.drop_unlabelled(read_flows(spark, tiny))
    preprocessor = features.Preprocessor.fit(flows_df)
    stages = [
        VectorAssembler(inputCols=list(preprocessor.space.names), outputCol="vector"),
        StandardScaler(inputCol="vector", outputCol="scaled"),
        StringIndexer(inputCol="label", outputCol="label_idx"),
    ]
    filled_df = features.fill_missing(flows_df, preprocessor.space.names)
    expected = (
        Pipeline(stages=stages)
        .fit(filled_df)
        .transform(filled_df)
        .orderBy("flow_id")
        .collect()
    )
    actual = preprocessor.transform(flows_df, "flow_id").orderBy("flow_id").collect()
    assert [row.label_idx for row in actual] == [row.label_idx for row in expected]
    np.testing.assert_allclose(
        [row.scaled for row in actual], [row.scaled.toArray() for row in expected]
    )


def test_saved_preprocessor_reproduces_output_on_subset(spark, tiny, tmp_path):
    prepared_df = preparation.prepare_features(spark, tiny, str(tmp_path)).where(
        "label = 'DDoS'"
    )
    snapshot = Store.at(spark, str(tmp_path), "preparation").latest()
    preprocessor = features.Preprocessor.from_tables(
        snapshot.read("scales"), snapshot.read("labels")
    )
    ddos_df = read_flows(spark, tiny).where("label = 'DDoS'")
    assert_same_rows(
        collect_rows(preprocessor.transform(ddos_df, "flow_id")),
        collect_rows(prepared_df),
    )


def test_clean_flows_records_feature_names_in_metadata_and_store(spark, tiny, tmp_path):
    cleaned_df = preparation.clean_flows(spark, tiny, str(tmp_path))
    names_df = Store.at(spark, str(tmp_path), "features").latest().read("names")
    assert (
        cleaned_df.schema["features"].metadata["names"] == brute.flows_in(tiny).features
    )
    assert sorted(collect_rows(names_df)) == list(
        enumerate(brute.flows_in(tiny).features)
    )


def test_column_names_are_normalized_and_validated(spark):
    df = spark.range(1).selectExpr(
        "1 AS ` Flow Bytes/s`", "2 AS `RÉGION  A.1`", "3 AS `Class `"
    )
    assert columns.normalize_columns(df).columns == [
        "flow_bytes_s",
        "région__a_1",
        "class",
    ]
    assert columns.resolve_label(df, "class").first().label == "3"
    with pytest.raises(ValueError, match="no 'label' column"):
        columns.resolve_label(df)
    with pytest.raises(ValueError, match="'A B' and 'a.b'"):
        columns.normalize_columns(df.toDF("A B", "a.b", "label"))


def test_second_benign_spelling_counts_toward_top_label_limit(spark):
    names = ["Benign", "BENIGN", "Benign-DNS", "benign ", "b", "a", "Z", "left out"]
    counts = [9, 8, 7, 6, 2, 2, 2, 1]
    flows_df = create_local_df(
        spark,
        [(name,) for name, count in zip(names, counts) for _ in range(count)],
        "label string",
    )
    assert [row.label for row in labels.top_attack_labels(flows_df).collect()] == [
        "Benign-DNS",
        "benign ",
        "Z",
        "a",
        "b",
    ]
    assert labels.select_attack_labels(flows_df) == ["Benign-DNS", "benign "]


def test_fingerprint_table_pivots_and_formats_means(spark):
    rows = [("a", 0, [1.0, 12345.6]), ("a", 2, [1.0, -0.256])]
    means_df = create_local_df(
        spark, rows, "label string, profile_id int, mean array<double>"
    )
    unpivoted_df = reports.unpivot_fingerprints(
        means_df,
        features.FeatureSpace(("x", "flow_bytes_s"), (1.0, 1.0)),
        ["flow_bytes_s"],
    )
    assert collect_rows(reports.build_fingerprint_table(unpivoted_df)) == [
        (
            "a",
            "flow_bytes_s",
            "Flow Bytes S",
            12345.6,
            None,
            -0.256,
            "12,345.60",
            None,
            "-0.26",
        )
    ]


def test_fingerprint_table_matches_sql_reference(spark, data_dir):
    means = {
        (r["label"], r["profile_id"]): r
        for r in run_sql(scoring_sql.PROFILE_FINGERPRINTS, data_dir).to_pylist()
    }
    expected = [
        (
            label,
            name,
            name.replace("_", " ").title(),
            *[means.get((label, i), {}).get(name) for i in range(3)],
        )
        for label in {label for label, _ in means}
        for name in SIGNATURE_FEATURES
    ]
    rows = collect_rows(scoring.fingerprint_table(spark, data_dir))
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        row[6:] == tuple(None if mean is None else f"{mean:,.2f}" for mean in row[3:6])
        for row in rows
    )
    assert [
        row[:2] for row in scoring.profile_fingerprints(spark, data_dir).collect()
    ] == sorted(means)
