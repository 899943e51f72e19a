from flashtally.plans import hits
from flashtally.plans import hits_sql
from tests.oracle import assert_matches


def test_jobs_compute_in_utc_whatever_the_session_zone(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches(hits.day_bounds(spark, sf0001), hits_sql.DAY_BOUNDS_SQL, sf0001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
