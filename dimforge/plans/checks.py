"""The warehouse's data checks, bound to the models they test."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimforge.functions.columns import not_refunded
from dimforge.operators.checks import (accepted_values_violations,
                                       not_null_violations, totals_match,
                                       unique_combination_violations,
                                       unique_violations)

ACCEPTED_TIERS = ["Bronze", "Silver", "Gold"]


def dq_unique_lifetime_key(lifetime: DataFrame) -> DataFrame:
    """Customer keys held by more than one lifetime row."""
    return unique_violations(lifetime, "customer_key").select("customer_key", "n_records")


def dq_not_null_lifetime_key(lifetime: DataFrame) -> DataFrame:
    """Lifetime rows without a customer key."""
    return not_null_violations(lifetime, "customer_key")


def dq_accepted_tiers(stg_tier_history: DataFrame) -> DataFrame:
    """Tier values other than Bronze, Silver and Gold (case-sensitive)."""
    return accepted_values_violations(stg_tier_history, "tier", ACCEPTED_TIERS).select(
        "tier", "n_records")


def dq_unique_tier_change(stg_tier_history: DataFrame) -> DataFrame:
    """(crm_id, valid_from) pairs logged more than once."""
    return unique_combination_violations(stg_tier_history, ["crm_id", "valid_from"]).select(
        "crm_id", "valid_from", "n_records")


def dq_revenue_totals(daily: DataFrame, fct: DataFrame, strict: bool = False) -> DataFrame:
    """Daily rollup revenue against the fact's non-refunded net revenue."""
    return totals_match(daily, "net_revenue", fct, "net_amount",
                        "agg_net_revenue", "fct_net_amount",
                        right_filter=not_refunded(), strict=strict)


def dq_lifetime_totals(lifetime: DataFrame, fct: DataFrame, strict: bool = False) -> DataFrame:
    """Lifetime rollup revenue against the fact's non-refunded net revenue."""
    return totals_match(lifetime, "lifetime_net_revenue", fct, "net_amount",
                        "agg_lifetime_revenue", "fct_net_amount",
                        right_filter=not_refunded(), strict=strict)
