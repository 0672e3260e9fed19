"""Deterministic score ordering.

Floating-point sums depend on addition order, which Spark does not guarantee. Scores are therefore
rounded for comparison, with ties broken by ascending id, and are reported unrounded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def score_key(score_col: str, places: int = SCORE_DECIMALS) -> Column:
    """Scale a score by ``10**places`` and round it to an integer sort key."""
    return F.floor(F.col(score_col) * 10.0**places + 0.5)


def order_by_score_desc(
    score_col: str, tiebreaker_col: str, places: int = SCORE_DECIMALS
) -> list[Column]:
    """Return sort expressions for rounded score descending, then ``tiebreaker_col`` ascending."""
    return [score_key(score_col, places).desc(), F.col(tiebreaker_col).asc()]


def rounding_lower_bound(threshold: float, places: int = SCORE_DECIMALS) -> float:
    """Return the bound that a score must exceed to reach ``threshold`` after rounding."""
    return threshold - 0.5 * 10.0**-places
