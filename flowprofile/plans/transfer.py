"""Jobs that train a model on one set of flows and apply it to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowprofile.functions.csv import is_blank
from flowprofile.operators.cohort import Cohort
from flowprofile.operators.columns import numeric_columns
from flowprofile.operators.labels import exclude_benign
from flowprofile.operators.profiles import Profiles
from flowprofile.operators.trees import fit_label_tree
from flowprofile.operators.validation import evaluate_on_later_flows
from flowprofile.runtime import create_local_df
from flowprofile.sources.captures import LINE_KEY, Captures
from flowprofile.sources.store import Store
from flowprofile.sources.tables import read_flows

# Generic label that capture files use for all attack types.
GENERIC_LABEL = "ATTACK"


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Fit profiles with the last ``days`` days held out, then evaluate them on the holdout flows.

    The model is saved to the ``model`` store and reloaded, so scoring does not depend on the training data. Each
    holdout flow is written to ``later_flows`` with its profile and distance, both null if its label has no profiles.
    """
    flows = read_flows(spark, data_dir)
    cutoff = flows.selectExpr(
        f"string(max(received_at) - INTERVAL {int(days)} DAYS)"
    ).first()[0]
    is_holdout = col("received_at") > lit(cutoff).cast(
        flows.schema["received_at"].dataType
    )
    model_version = Store.at(spark, output_dir, "model").replace(
        Cohort.of(flows.where(~is_holdout)).fit_profiles().to_tables()
    )

    model = Profiles.from_tables(
        model_version.read("scales"), model_version.read("centres")
    )
    scored = model.score(
        flows.where(is_holdout), "flow_id", "received_at", keep_unmatched=True
    )
    scored = scored.select("flow_id", "received_at", "label", "profile_id", "distance")
    output_version = Store.at(spark, output_dir, "later_flows").replace(
        {"flows": scored}
    )
    return evaluate_on_later_flows(model, output_version.read("flows"))


def relabel_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a specific attack label for each ATTACK line in the CSV captures using a decision tree.

    The tree is trained on all flows with a specific attack label, using the features shared by the flow table and
    every usable capture file. The ``relabelled_captures`` store receives the feature names as ``features`` and the
    typed rows, with both labels, as ``flows``.
    """
    flows = read_flows(spark, data_dir)
    captures = Captures.from_tables(spark, data_dir)
    shared_features = captures.shared_names(numeric_columns(flows))
    training_flows = (
        exclude_benign(flows)
        .where(f"NOT {is_blank('label')}")
        .where(col("label") != GENERIC_LABEL)
    )
    tree = fit_label_tree(training_flows, shared_features, ["flow_id"], fraction=1.0)
    capture_flows = captures.flows(
        {"label": "string", **dict.fromkeys(shared_features, "double")}
    )
    relabelled = tree.predict(
        capture_flows.where(col("label") == GENERIC_LABEL), "specific_label"
    )
    tables = {
        "features": create_local_df(spark, zip(shared_features), "feature string"),
        "flows": relabelled,
    }
    output_version = Store.at(spark, output_dir, "relabelled_captures").replace(tables)
    return output_version.read("flows").select(*LINE_KEY, "specific_label")
