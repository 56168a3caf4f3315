"""Label predicates, profile naming and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    regexp_extract,
    regexp_like,
    translate,
    when,
)

NO_ACTION = "N/A"

_PROFILE_KEY = r"(?s)\A(.*)_P([0-9]{1,9})\z"


def is_benign(label: Column | str) -> Column:
    """Check whether the label equals 'benign', ignoring case. Such labels are not selected for profiling."""
    return regexp_like(label, lit(r"(?i)\Abenign\z"))


def contains_benign(label: Column | str) -> Column:
    """Check whether a label or profile key contains 'benign', ignoring case. Such traffic needs no mitigation."""
    return regexp_like(label, lit("(?i)benign"))


def profile_key(
    label: Column | str = "label", profile_id: Column | str = "profile_id"
) -> Column:
    """Build the key that identifies a profile in ratings, such as ``DDoS_P0``; null if there is no profile."""
    return concat(label, lit("_P"), profile_id).alias("profile_key")


def split_profile_key(key: Column | str = "profile_key") -> list[Column]:
    """Parse a profile key into ``label`` and ``profile_id``; both are null if the key is malformed."""
    is_valid = regexp_like(key, lit(_PROFILE_KEY))
    return [
        when(is_valid, regexp_extract(key, _PROFILE_KEY, 1)).alias("label"),
        when(is_valid, regexp_extract(key, _PROFILE_KEY, 2).cast("int")).alias(
            "profile_id"
        ),
    ]


def profile_name(profile_id: Column | str = "profile_id") -> Column:
    """Build a profile's display name for reports, such as ``Profile 0``."""
    return concat(lit("Profile "), profile_id)


def format_feature_name(feature: str) -> str:
    """Format a feature name for reports: ``flow_bytes_s`` becomes ``Flow Bytes S``."""
    return feature.replace("_", " ").title()


def format_report_number(value: Column | str, grouping: bool = True) -> Column:
    """Format a number to two decimal places, with thousands separators if ``grouping`` is set."""
    formatted = format_number(value, 2)
    return formatted if grouping else translate(formatted, ",", "")
