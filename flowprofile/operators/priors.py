"""Rule-based priors for an action's effectiveness against an attack type, before any outcomes are observed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from flowprofile.functions.sql import double_literal, string_array, text_literal
from flowprofile.operators.labels import exclude_benign


class PriorRule(NamedTuple):
    """An effectiveness band for ``actions`` on profile keys containing ``marker``. Empty ``actions`` matches any action."""

    marker: str
    actions: tuple[str, ...]
    low: float
    high: float


# Default effectiveness bands. Matching is case-sensitive, and the first matching rule applies.
PRIOR_RULES = (
    PriorRule("DoS", ("Rate-Limit-IPs", "Blacklist-IP"), 0.8, 1.0),
    PriorRule("Botnet", (), 0.7, 0.95),
    PriorRule("ATTACK", ("Isolate-Host", "Blacklist-IP"), 0.7, 0.95),
    PriorRule("", ("Analyze-Payload",), 0.6, 0.8),
    PriorRule("", (), 0.1, 0.5),
)


def candidate_actions(profiles: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Pair each distinct attack ``profile_key`` with every action in ``actions``."""
    attack_keys = exclude_benign(
        profiles.select("profile_key"), "profile_key"
    ).distinct()
    return attack_keys.withColumn("action", explode(expr(string_array(actions))))


def with_prior(pairs: DataFrame, rules: Sequence[PriorRule] = PRIOR_RULES) -> DataFrame:
    """Add the matching ``rule_no``, its band and the band midpoint (``prior``) for each ``profile_key`` and ``action``."""
    branches = []
    for rule_no, rule in enumerate(rules, 1):
        condition = f"contains(profile_key, {text_literal(rule.marker)})"
        if rule.actions:
            condition += (
                f" AND action IN ({', '.join(map(text_literal, rule.actions))})"
            )
        band = f"{double_literal(rule.low)} AS low, {double_literal(rule.high)} AS high"
        branches.append(f"WHEN {condition} THEN struct({rule_no} AS rule_no, {band})")
    with_rule = pairs.selectExpr("*", f"CASE {' '.join(branches)} END AS _rule")
    return with_rule.selectExpr(
        *pairs.columns, "_rule.*", "(_rule.low + _rule.high) / 2 AS prior"
    )


def effectiveness_priors(
    profiles: DataFrame,
    actions: Sequence[str],
    rules: Sequence[PriorRule] = PRIOR_RULES,
) -> DataFrame:
    """Return the prior for every combination of attack profile and action."""
    return with_prior(candidate_actions(profiles, actions), rules)


def check_priors(
    ratings: DataFrame, rules: Sequence[PriorRule] = PRIOR_RULES
) -> DataFrame:
    """Count the valid attack ratings below, within and above the prior band, by rule and action."""
    return (
        with_prior(exclude_benign(ratings, "profile_key"), rules)
        .groupBy("rule_no", "action")
        .agg(
            expr("count(*) AS rating_count"),
            expr("avg(effectiveness) AS mean_effectiveness"),
            expr("count_if(effectiveness < low) AS below_band"),
            expr("count_if(effectiveness BETWEEN low AND high) AS in_band"),
            expr("count_if(effectiveness > high) AS above_band"),
        )
    )
