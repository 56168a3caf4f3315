"""Column name normalization, validation and selection for flow tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, IntegerType

# Only these types become features by default: wider integers tend to be identifiers.
FEATURE_TYPES = (IntegerType, DoubleType)


def clean_name(heading: str) -> str:
    """Trim and lowercase a column name, replacing spaces, slashes and dots with underscores."""
    return re.sub(r"[ /.]", "_", heading.strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ``ValueError`` if two of them collide."""
    raw_names: dict[str, str] = {}
    for raw_name in df.columns:
        name = clean_name(raw_name)
        if name in raw_names:
            raise ValueError(
                f"Columns {raw_names[name]!r} and {raw_name!r} both clean to {name!r}."
            )
        raw_names[name] = raw_name
    return df.toDF(*raw_names)


def resolve_label(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Find ``label_col`` by its normalized name, rename it to ``label`` and cast it to string."""
    source_col = next(
        (
            column
            for column in df.columns
            if clean_name(column) == clean_name(label_col)
        ),
        None,
    )
    if source_col is None:
        raise ValueError(f"The table has no {label_col!r} column; it has {df.columns}.")
    if source_col != "label" and "label" in df.columns:
        raise ValueError(
            f"Cannot use {source_col!r} as the label: another column is already called 'label'."
        )
    renamed_df = df.withColumnRenamed(source_col, "label")
    return renamed_df.withColumn("label", renamed_df["label"].cast("string"))


def require_columns(
    df: DataFrame, required_cols: Sequence[str], table_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise ValueError(f"The {table_name} table lacks the columns {missing}.")


def numeric_columns(
    df: DataFrame,
    types: tuple[type[DataType], ...] = FEATURE_TYPES,
    exclude: Sequence[str] = (),
) -> list[str]:
    """Return candidate feature columns of the given types in schema order, omitting ``label`` and ``exclude``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types)
        and field.name != "label"
        and field.name not in exclude
    ]
