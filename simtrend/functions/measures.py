"""Similarity formulas over the columns of a pair-statistics table.

Column names follow ``operators.pairs.pair_statistics``: per pair ``c`` shared
terms, ``e`` shared terms with equal counts, ``dot``, ``hab``, ``p``, ``rdot``,
``rp``; per book ``v``, ``n``, ``q``, ``h``, ``r``, ``r2`` with suffix ``_a``
or ``_b``. A zero denominator, or a value built from one, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _c(name: str) -> Column:
    return F.col(name)


def norm_product(a: str, b: str) -> Column:
    """``sqrt(a) * sqrt(b)`` computed as ``sqrt(a * b)`` in DOUBLE, exact for a == b."""
    return F.sqrt(_c(a).cast("double") * _c(b).cast("double"))


# Legacy percentages, with the legacy definitions (tuple Jaccard, integer reciprocals).

def legacy_jaccard() -> Column:
    """Method 1: equal (term, count) tuples over all tuples of both books, in percent."""
    return ratio(F.lit(100) * _c("e"), _c("v_a") + _c("v_b"))


def legacy_cosine_distance() -> Column:
    """Method 2: one minus the cosine of the count vectors, in percent."""
    cosine = ratio(_c("dot"), norm_product("q_a", "q_b"))
    return F.lit(100.0) * (F.lit(1.0) - cosine)


def legacy_reciprocal_cosine() -> Column:
    """Method 3 with integer reciprocals: only terms used once count, in percent."""
    return ratio(F.lit(100) * _c("hab"), norm_product("h_a", "h_b"))


def legacy_harmonic_parts() -> dict[str, Column]:
    """The two harmonic means of method 4 and their ratio, as the job computes them."""
    shared = ratio(_c("c"), _c("p"))
    overall = ratio(_c("v_a") + _c("v_b"), _c("h_a") + _c("h_b"))
    return {"shared": shared, "all": overall, "factor": F.try_divide(shared, overall)}


def legacy_harmonic_jaccard() -> Column:
    """Method 4: method 1 scaled by the legacy harmonic factor, in percent."""
    return legacy_jaccard() * legacy_harmonic_parts()["factor"]


LEGACY_METHODS = {
    "jaccard": legacy_jaccard,
    "cosine_distance": legacy_cosine_distance,
    "reciprocal_cosine": legacy_reciprocal_cosine,
    "harmonic_jaccard": legacy_harmonic_jaccard,
}


# Standard ratios: what the method description defines.

def jaccard() -> Column:
    """Shared distinct terms over all distinct terms of both books."""
    return ratio(_c("c"), _c("v_a") + _c("v_b") - _c("c"))


def cosine() -> Column:
    """Cosine of the two term-count vectors."""
    return ratio(_c("dot"), norm_product("q_a", "q_b"))


def reciprocal_cosine() -> Column:
    """Cosine of the reciprocal-count vectors (true division)."""
    return ratio(_c("rdot"), norm_product("r2_a", "r2_b"))


def standard_harmonic_parts() -> dict[str, Column]:
    """Harmonic mean of shared counts, of all counts, and their ratio (not clamped)."""
    shared = ratio(F.lit(2) * _c("c"), _c("rp"))
    overall = ratio(_c("v_a") + _c("v_b"), _c("r_a") + _c("r_b"))
    return {"shared": shared, "all": overall, "factor": F.try_divide(shared, overall)}


def harmonic_jaccard() -> Column:
    """Jaccard scaled by the standard harmonic factor; may exceed Jaccard."""
    return jaccard() * standard_harmonic_parts()["factor"]


def jaccard_penalized(alpha: float = 1.0) -> Column:
    """Jaccard with ``alpha * |n_a - n_b|`` added to the denominator."""
    den = (_c("v_a") + _c("v_b") - _c("c")).cast("double") + F.lit(float(alpha)) * F.abs(
        _c("n_a") - _c("n_b")
    ).cast("double")
    return ratio(_c("c"), den)


STANDARD_METHODS = {
    "jaccard": jaccard,
    "cosine": cosine,
    "reciprocal_cosine": reciprocal_cosine,
    "harmonic_jaccard": harmonic_jaccard,
}
