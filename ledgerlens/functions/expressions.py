"""Column expressions shared by features, reports and scoring.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage codegen.  Tier ladders keep their own closedness:
some are left-closed ``<`` ladders, the model tiers are right-closed cuts with
the lowest edge included, so a score of exactly 0.0 still gets a tier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed category codes of the supervised fraud model (unknown or null -> 0).
CHANNEL_CODES = {"Online Banking": 0, "Mobile App": 1, "ATM": 2, "Branch": 3, "Point of Sale": 4}
TXN_TYPE_CODES = {"DEBIT": 0, "CREDIT": 1, "TRANSFER": 2, "WITHDRAWAL": 3, "DEPOSIT": 4, "PAYMENT": 5}
# Risk rating codes (alphabetical order; unknown or null -> 1, the LOW code).
RISK_RATING_CODES = {"HIGH": 0, "LOW": 1, "MEDIUM": 2}

HIGH_VALUE_THRESHOLD = 5000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_map(c: str | Column, codes: dict[str, int], default: int) -> Column:
    """Exact-text lookup of a fixed code table; anything else gets ``default``."""
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[col_of(c)], F.lit(default)).cast("int")


def flag(condition: Column) -> Column:
    """Boolean condition as 0/1 int; a null condition counts as 0."""
    return F.when(condition, 1).otherwise(0).cast("int")


def bool_to_int(c: str | Column) -> Column:
    return F.coalesce(col_of(c).cast("boolean"), F.lit(False)).cast("int")


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday (Spark's dayofweek: 1 = Sunday .. 7 = Saturday)."""
    return F.dayofweek(col_of(ts)).isin(1, 7)


def is_late_night(ts: str | Column) -> Column:
    return F.hour(col_of(ts)).between(0, 5)


def is_unusual_hour(ts: str | Column) -> Column:
    h = F.hour(col_of(ts))
    return (h < 6) | (h > 22)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Guarded ratio as double: null when the denominator is null or 0."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def pct_change(latest: str | Column, previous: str | Column) -> Column:
    """Percent change, 0 when the base is 0."""
    prev = col_of(previous).cast("double")
    return F.when(prev == 0, F.lit(0.0)).otherwise((col_of(latest).cast("double") - prev) / prev * 100.0)


def years_between(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end`` divided by 365.25."""
    return F.datediff(col_of(end), col_of(start)) / F.lit(365.25)


def left_closed_ladder(c: str | Column, cuts: list[float], labels: list[str]) -> Column:
    """``labels[i]`` when value < cuts[i] (first match); last label otherwise, nulls included."""
    v = col_of(c)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(v < cut, label) if expr is None else expr.when(v < cut, label)
    return expr.otherwise(labels[-1])


def right_closed_tier(c: str | Column, cuts: list[float], labels: list[str]) -> Column:
    """Right-closed cut with the lowest edge included: [lo, c1], (c1, c2], ... ; null stays null."""
    v = col_of(c)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(v <= cut, label) if expr is None else expr.when(v <= cut, label)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(labels[-1]))


def fraud_risk_level(score: str | Column) -> Column:
    """Existing fraud score level: Low < 0.3, Medium < 0.6, else High (null falls to High)."""
    return left_closed_ladder(score, [0.3, 0.6], ["Low", "Medium", "High"])


def delinquency_bucket(days_late: str | Column) -> Column:
    d = col_of(days_late)
    return (F.when(d == 0, "Current").when(d <= 30, "1-30 Days Late").when(d <= 60, "31-60 Days Late")
            .otherwise("60+ Days Late"))


def credit_band(score: str | Column) -> Column:
    """Poor < 580, Fair < 670, Good < 740, else Excellent (null included in Excellent)."""
    return left_closed_ladder(score, [580, 670, 740], ["Poor", "Fair", "Good", "Excellent"])


def credit_risk_tier(p: str | Column) -> Column:
    """Default-probability tier, left-closed: LOW < 0.1 <= MODERATE < 0.3 <= HIGH < 0.5 <= VERY_HIGH."""
    v = col_of(p)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        left_closed_ladder(v, [0.1, 0.3, 0.5], ["LOW_RISK", "MODERATE_RISK", "HIGH_RISK", "VERY_HIGH_RISK"]))


def churn_risk_tier(p: str | Column) -> Column:
    """Churn tier: Low [0, 0.3], Medium (0.3, 0.6], High (0.6, 1]."""
    return right_closed_tier(p, [0.3, 0.6], ["Low", "Medium", "High"])


def anomaly_fraud_tier(p: str | Column) -> Column:
    """Anomaly tier: Low [0, 0.7], Medium (0.7, 0.85], High (0.85, 1]."""
    return right_closed_tier(p, [0.7, 0.85], ["Low", "Medium", "High"])


def churn_risk_category(p: str | Column) -> Column:
    """SQL-scored churn category: High Risk > 0.7, Medium Risk > 0.4, else Low Risk."""
    v = col_of(p)
    return F.when(v > 0.7, "High Risk").when(v > 0.4, "Medium Risk").otherwise("Low Risk")


def first_of_month(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")
