"""The pick rules agree with a plain Python brute force on random inputs
(NULLs, zeros, negatives and ties included), in aggregate and array form."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.choice import (
    arg_greatest, arg_least_nonzero, array_arg_greatest, array_arg_least_nonzero, least_nonzero,
)

VALUES = st.one_of(st.none(), st.sampled_from([0.0, -2.0, 3.0, 3.0, 1.5, -0.5]))
EXAMPLES = st.lists(st.lists(VALUES, min_size=1, max_size=6), min_size=1, max_size=40)


def expected(values):
    present = [(v, i) for i, v in enumerate(values) if v is not None]
    nonzero = [(v, i) for v, i in present if v != 0]
    top = min(present, key=lambda p: (-p[0], p[1])) if present else None
    low = min(nonzero, key=lambda p: (p[0], p[1])) if nonzero else None
    return (
        f"a{top[1]}" if top else None,
        f"a{low[1]}" if low else None,
        low[0] if low else 0.0,
    )


@settings(max_examples=5, deadline=None)
@given(EXAMPLES)
def test_pick_rules(spark, examples):
    rows = [(k, f"a{i}", v, i) for k, values in enumerate(examples) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k INT, asset STRING, v DOUBLE, o INT")
    got = {
        r["k"]: (r["g"], r["l"], r["n"], r["ag"], r["al"])
        for r in df.groupBy("k").agg(
            arg_greatest("asset", "v", "o").alias("g"),
            arg_least_nonzero("asset", "v", "o").alias("l"),
            least_nonzero("v").alias("n"),
            array_arg_greatest(F.array_sort(F.collect_list(F.struct(
                F.col("o").alias("ordinal"), F.col("asset").alias("name"), F.col("v").alias("value"))))).alias("ag"),
            array_arg_least_nonzero(F.array_sort(F.collect_list(F.struct(
                F.col("o").alias("ordinal"), F.col("asset").alias("name"), F.col("v").alias("value"))))).alias("al"),
        ).collect()
    }
    for k, values in enumerate(examples):
        g, low, n = expected(values)
        assert got[k] == (g, low, n, g, low), (values, got[k])
