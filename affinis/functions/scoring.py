"""Scoring expressions: time decay and the Wilson lower bound.

Both are plain Catalyst expressions, so they stay inside whole-stage codegen
and can be used from SQL as well (see ``register_sql_functions``).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Standard normal quantile for a two-sided 95% interval.
WILSON_Z = 1.959963984540054
DAY_MS = 86_400_000
# Weight kept per day of age: an event n days old weighs 0.99 ^ n.
DEFAULT_DECAY_RATE = 0.99


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decay_weight(ts_ms, as_of_ms: int, rate: float = DEFAULT_DECAY_RATE) -> Column:
    """rate ^ ceil(age in days): an age in (0, 24 h] gives ``rate``, age 0 gives 1.

    Events after ``as_of_ms`` weigh more than 1; the weight is not clamped.
    """
    age_days = F.ceil((F.lit(as_of_ms) - _col(ts_ms)) / F.lit(float(DAY_MS)))
    return F.pow(F.lit(rate), age_days)


def whole_count(x) -> Column:
    """ceil of a weight sum, rounded to 9 decimals first so that float noise in
    a sum such as 100 x 0.99 does not move it across an integer."""
    return F.ceil(F.round(_col(x), 9))


def wilson_whole(n, k) -> Column:
    """Wilson lower bound for whole-number trials ``n`` and successes ``k``
    (already passed through ``whole_count``); N = max(n, k)."""
    k, trials = _col(k), _col(n)
    n = F.greatest(trials, k)
    z2 = WILSON_Z * WILSON_Z
    p = F.try_divide(k, n)
    centre = p + F.try_divide(F.lit(z2), 2.0 * n)
    spread = F.lit(WILSON_Z) * F.sqrt(
        F.try_divide(p * (1.0 - p), n) + F.try_divide(F.lit(z2), 4.0 * n * n))
    bound = F.try_divide(centre - spread, 1.0 + F.try_divide(F.lit(z2), n))
    return F.when(k.isNull() | trials.isNull(), F.lit(None).cast("double")) \
        .when(k == 0, F.lit(0.0)).otherwise(bound)


def wilson_lower(trials, successes) -> Column:
    """Lower end of the 95% Wilson score interval; trials first.

    K = ceil(successes), N = max(ceil(trials), K), p = K / N, after rounding both
    to 9 decimals. Zero successes give exactly 0. A NULL input gives NULL.
    """
    return wilson_whole(whole_count(trials).cast("double"), whole_count(successes).cast("double"))


WILSON_SQL_BODY = (
    "CASE WHEN k IS NULL OR n IS NULL THEN CAST(NULL AS DOUBLE) "
    "WHEN ceil(round(k, 9)) = 0 THEN 0.0D ELSE "
    "(ceil(round(k, 9)) / greatest(ceil(round(n, 9)), ceil(round(k, 9)))"
    " + {z2} / (2 * greatest(ceil(round(n, 9)), ceil(round(k, 9))))"
    " - {z} * sqrt((ceil(round(k, 9)) / greatest(ceil(round(n, 9)), ceil(round(k, 9))))"
    " * (1 - ceil(round(k, 9)) / greatest(ceil(round(n, 9)), ceil(round(k, 9))))"
    " / greatest(ceil(round(n, 9)), ceil(round(k, 9)))"
    " + {z2} / (4 * greatest(ceil(round(n, 9)), ceil(round(k, 9)))"
    " * greatest(ceil(round(n, 9)), ceil(round(k, 9))))))"
    " / (1 + {z2} / greatest(ceil(round(n, 9)), ceil(round(k, 9)))) END"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Expose ``wilson(trials, successes)`` to SQL as a SQL-bodied function."""
    body = WILSON_SQL_BODY.format(z=repr(WILSON_Z), z2=repr(WILSON_Z * WILSON_Z))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION wilson(n DOUBLE, k DOUBLE) "
        f"RETURNS DOUBLE RETURN {body}")
