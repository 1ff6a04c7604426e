"""Property-based checks of the decimal ratio against Python's exact decimals, on values
generated for the test."""

from decimal import ROUND_DOWN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopmarts.functions import ratio_or_zero, trunc_div

money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


def expected(a: Decimal, b: Decimal, scale: int):
    """a / b cut toward zero at ``scale`` places (quotients here stay below 1e10)."""
    if b == 0:
        return None
    return (a / b).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_DOWN)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(money, money), min_size=1, max_size=300))
def test_trunc_div_matches_exact_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(10,2), b decimal(10,2)")
    got = [(r.a, r.b, r.q2, r.q4) for r in df.select(
        "a", "b", trunc_div(F.col("a"), F.col("b"), 2).alias("q2"),
        trunc_div(F.col("a"), F.col("b"), 4).alias("q4")).collect()]
    for a, b, q2, q4 in got:
        assert q2 == expected(a, b, 2), (a, b, q2)
        assert q4 == expected(a, b, 4), (a, b, q4)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(money, money), min_size=1, max_size=200))
def test_ratio_or_zero_is_zero_for_non_positive_divisors(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(10,2), b decimal(10,2)")
    for r in df.select("a", "b", ratio_or_zero(F.col("a"), F.col("b")).alias("r")).collect():
        if r.b <= 0:
            assert r.r == 0
        else:
            assert r.r == expected(r.a, r.b, 4)
