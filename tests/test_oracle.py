import pytest

from flashtally.plans import hits, hits_sql
from tests.oracle import assert_matches


def test_comparison_catches_a_wrong_window(spark, sf0001):
    wrong = hits_sql.WINDOWED_TOP_N_SQL.replace("60000000", "60000001")
    with pytest.raises(AssertionError):
        assert_matches(hits.windowed_top_n(spark, sf0001), wrong, sf0001)


def test_comparison_catches_a_missing_row(spark, sf0001):
    df = hits.kv_set(spark, sf0001)
    with pytest.raises(AssertionError):
        assert_matches(df.limit(df.count() - 1), hits_sql.KV_SET_SQL, sf0001)


def test_comparison_catches_a_wrong_count(spark, sf0001):
    from pyspark.sql import functions as F

    df = hits.title_behaviour_counts(spark, sf0001)
    bumped = df.withColumn("total", F.when(F.col("item") == F.lit(df.first()["item"]),
                                           F.col("total") + 1).otherwise(F.col("total")))
    with pytest.raises(AssertionError):
        assert_matches(bumped, hits_sql.TITLE_BEHAVIOUR_COUNTS_SQL, sf0001)
