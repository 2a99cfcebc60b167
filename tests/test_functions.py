"""Exact rounding and distributed numbering."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from salesmart.functions.money import ratio
from salesmart.functions.ordering import sequence

CENTS = st.integers(min_value=-10**12, max_value=10**12)


def _expected(n: Decimal, d: Decimal, places: int):
    if d == 0:
        return None
    q = abs(n) / abs(d)
    r = q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return -r if (n < 0) != (d < 0) and r != 0 else r


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=1, max_size=20), st.sampled_from([0, 1, 2]))
def test_ratio_is_exact_half_away_from_zero(spark, pairs, places):
    schema = StructType([StructField("n", DecimalType(38, 2)), StructField("d", DecimalType(38, 2))])
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(rows, schema)
    got = [r.q for r in df.select(ratio(F.col("n"), F.col("d"), places).alias("q")).collect()]
    want = [_expected(n, d, places) for n, d in rows]
    assert got == want


def test_ratio_ties_and_signs(spark):
    df = spark.createDataFrame([(Decimal("1.25"), 10), (Decimal("-1.25"), 10), (Decimal("0.125"), 1)], "n decimal(10,3), d int")
    got = [r.q for r in df.select(ratio(F.col("n"), F.col("d"), 2).alias("q")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.13")]


def test_sequence_matches_a_global_window(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("k"),
        (F.col("id") % 7).alias("g"),
        F.lit(1).alias("v"),
    ).repartition(13)
    out = sequence(df, [F.asc("k")], "idx", within=("g",), running=("v", "run"), total="tot")
    ref = df.withColumn("ref", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    joined = out.join(ref, ["k", "g"])
    bad = joined.filter((F.col("idx") != F.col("ref")) | (F.col("run") != F.col("ref"))).count()
    assert bad == 0
    totals = {r.g: r.tot for r in out.select("g", "tot").distinct().collect()}
    assert totals == {g: len(range(g, 5000, 7)) for g in range(7)}
