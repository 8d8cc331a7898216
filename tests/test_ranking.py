from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.operators.ranking import global_rank


def test_global_rank_matches_a_single_window(spark):
    df = spark.range(5000).select((F.col("id") % 37).alias("score"), F.col("id").cast("string").alias("term"))
    ranked = global_rank(df, F.desc("score"), F.asc("term")).select("term", "rank")
    expected = df.select("term", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("term"))).alias("rank"))
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, expected.collect()))


def test_global_rank_of_nothing(spark):
    df = spark.createDataFrame([], "term string, score double")
    assert global_rank(df, F.desc("score"), F.asc("term")).collect() == []
