"""Scale guards: broadcasts only under a byte bound."""

from pyspark.sql import functions as F

from tripstar.operators.bounded import bounded_broadcast


def hinted(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString() or "broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_under_the_bound(spark):
    df = spark.range(1000).selectExpr("id", "cast(id as string) AS name")
    size = sum(8 + 8 + len(str(i)) + 16 for i in range(1000))
    assert hinted(bounded_broadcast(df))
    assert hinted(bounded_broadcast(df, max_bytes=size))
    assert not hinted(bounded_broadcast(df, max_bytes=size - 1))


def test_long_values_count_with_their_real_length(spark):
    texts = spark.range(4).select(F.repeat(F.lit("x"), 5000).alias("text"))
    arrays = spark.range(4).select(F.array_repeat(F.lit(1), 1000).alias("numbers"), F.create_map(F.lit("k"), F.array_repeat(F.lit("v"), 100)).alias("m"))
    assert not hinted(bounded_broadcast(texts, 20_000)) and hinted(bounded_broadcast(texts, 21_000))
    assert not hinted(bounded_broadcast(arrays, 32_000)) and hinted(bounded_broadcast(arrays, 60_000))
