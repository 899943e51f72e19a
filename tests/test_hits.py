import pytest

from flashtally.plans import hits, hits_sql
from tests.oracle import assert_matches

CASES = [
    (hits.sliding_count, hits_sql.SLIDING_COUNT_SQL),
    (hits.board_ranking, hits_sql.BOARD_RANKING_SQL),
    (hits.hourly_click_ranking, hits_sql.HOURLY_CLICK_RANKING_SQL),
    (hits.windowed_top_n, hits_sql.WINDOWED_TOP_N_SQL),
    (hits.board_leaderboard, hits_sql.LEADERBOARD_SQL),
    (hits.daily_top_titles, hits_sql.DAILY_TOP_TITLES_SQL),
    (hits.book_tally_update, hits_sql.BOOK_TALLY_UPDATE_SQL),
    (hits.book_tally_upsert, hits_sql.BOOK_TALLY_UPSERT_SQL),
    (hits.kv_set, hits_sql.KV_SET_SQL),
    (hits.kv_hash_set, hits_sql.KV_HASH_SET_SQL),
    (hits.topic_string_read, hits_sql.TOPIC_STRING_READ_SQL),
    (hits.click_filter, hits_sql.CLICK_FILTER_SQL),
    (hits.kafka_replay_from_time, hits_sql.KAFKA_REPLAY_FROM_TIME_SQL),
    (hits.kafka_start_offsets, hits_sql.KAFKA_START_OFFSETS_SQL),
    (hits.kafka_topic_pattern, hits_sql.KAFKA_TOPIC_PATTERN_SQL),
    (hits.format_time_columns, hits_sql.FORMAT_TIME_COLUMNS_SQL),
    (hits.day_bounds, hits_sql.DAY_BOUNDS_SQL),
    (hits.title_behaviour_counts, hits_sql.TITLE_BEHAVIOUR_COUNTS_SQL),
    (hits.late_hits, hits_sql.LATE_HITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_hit_jobs_match_expected_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_late_hits_across_many_offset_blocks(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    df = hits.late_hits(spark, tables_dir, block_offsets=7)
    assert_matches(df, hits_sql.LATE_HITS_SQL, tables_dir)
