"""Expected-result SQL (DuckDB dialect) for the hit-log jobs.

Each statement states what its job returns by brute force: windows are
enumerated for every pane and ranked with ``row_number``. Tests run them over
the same Parquet tables, registered as views under their table names, and
compare the results with the Spark jobs.
"""

_HITS = """
WITH rec AS (SELECT DISTINCT * FROM hit_log),
hits AS (SELECT decode(value) AS item, "timestamp" AS ts, epoch_us("timestamp") AS us, key
         FROM rec WHERE value IS NOT NULL)
"""


def _window_counts(size_s: int, slide_s: int, where: str = "TRUE") -> str:
    k = size_s // slide_s
    return f"""
panes AS (SELECT item, us // {slide_s * 1_000_000} AS pane, count(*) AS n FROM hits
          WHERE {where} GROUP BY ALL),
counts AS (SELECT pane - i AS w, item, sum(n)::BIGINT AS count
           FROM panes, range({k}) r(i) GROUP BY ALL)
"""


def _ranked(size_s: int, slide_s: int) -> str:
    return f"""
SELECT make_timestamp(w * {slide_s * 1_000_000}) AS window_start,
       make_timestamp(w * {slide_s * 1_000_000} + {size_s * 1_000_000}) AS window_end,
       rank::INTEGER AS rank, item, count
FROM (SELECT w, item, count,
             row_number() OVER (PARTITION BY w ORDER BY count DESC, item) AS rank
      FROM counts) WHERE rank <= 3
"""


SLIDING_COUNT_SQL = _HITS + "," + _window_counts(600, 5) + """
SELECT make_timestamp(w * 5000000) AS window_start,
       make_timestamp(w * 5000000 + 600000000) AS window_end, item, count
FROM counts
"""

BOARD_RANKING_SQL = _HITS + "," + _window_counts(600, 5) + _ranked(600, 5)

HOURLY_CLICK_RANKING_SQL = (_HITS + "," + _window_counts(3600, 5, "key = 'click'::BLOB")
                            + _ranked(3600, 5))

WINDOWED_TOP_N_SQL = _HITS + "," + _window_counts(60, 60) + _ranked(60, 60)

LEADERBOARD_SQL = _HITS + "," + _window_counts(600, 5) + """,
ranked AS (SELECT w, item, count,
                  row_number() OVER (PARTITION BY w ORDER BY count DESC, item) AS rank
           FROM counts QUALIFY rank <= 3)
SELECT make_timestamp(w * 5000000) AS window_start,
       make_timestamp(w * 5000000 + 600000000) AS window_end,
       list(item ORDER BY rank) AS items, list(count ORDER BY rank) AS counts
FROM ranked GROUP BY w
"""

DAILY_TOP_TITLES_SQL = _HITS + """,
daily AS (SELECT CAST(timezone('Asia/Shanghai', ts) AS DATE) AS day, item, count(*) AS hits
          FROM hits GROUP BY ALL)
SELECT day, rank::INTEGER AS rank, item, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, item) AS rank FROM daily)
WHERE rank <= 3
"""

_LATEST = _HITS + """,
latest AS (SELECT item, max(us) // 5000000 * 5000000 AS s FROM hits GROUP BY item),
last_counts AS (SELECT h.item, count(*)::BIGINT AS count FROM hits h JOIN latest l USING (item)
                WHERE h.us >= l.s AND h.us < l.s + 600000000 GROUP BY h.item)
"""

BOOK_TALLY_UPDATE_SQL = _LATEST + """
SELECT b.name, coalesce(c.count, b.count) AS count
FROM book_tally b LEFT JOIN last_counts c ON b.name = c.item
"""

BOOK_TALLY_UPSERT_SQL = _LATEST + """
SELECT coalesce(c.item, b.name) AS name,
       CASE WHEN c.item IS NOT NULL THEN c.count ELSE b.count END AS count
FROM book_tally b FULL OUTER JOIN last_counts c ON b.name = c.item
"""

KV_SET_SQL = _LATEST + "SELECT item AS key, CAST(count AS VARCHAR) AS value FROM last_counts"

KV_HASH_SET_SQL = _LATEST + """
SELECT 'HASH_NAME' AS hash, item AS field, CAST(count AS VARCHAR) AS value FROM last_counts
"""

TOPIC_STRING_READ_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS behaviour, decode(value) AS text
FROM (SELECT DISTINCT * FROM hit_log)
"""

CLICK_FILTER_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(value) AS item
FROM (SELECT DISTINCT * FROM hit_log) WHERE key = 'click'::BLOB
"""

KAFKA_REPLAY_FROM_TIME_SQL = """
WITH rec AS (SELECT DISTINCT * FROM hit_log),
starts AS (SELECT topic, "partition", min("offset") AS s FROM rec
           WHERE "timestamp" >= TIMESTAMPTZ '2026-11-11 00:00:00+00' GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r."timestamp", decode(r.value) AS text
FROM rec r JOIN starts USING (topic, "partition") WHERE r."offset" >= starts.s
"""

KAFKA_START_OFFSETS_SQL = """
WITH rec AS (SELECT DISTINCT * FROM hit_log WHERE topic = 'book-hits'),
starts AS (SELECT "partition", min("offset") + 1000 AS s FROM rec GROUP BY ALL)
SELECT r."partition", r."offset", r."timestamp", decode(r.value) AS text
FROM rec r JOIN starts USING ("partition") WHERE r."offset" >= starts.s
"""

KAFKA_TOPIC_PATTERN_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(value) AS text
FROM (SELECT DISTINCT * FROM hit_log) WHERE regexp_full_match(topic, 'book-hits-[0-9]+')
"""

FORMAT_TIME_COLUMNS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", timezone('Asia/Shanghai', "timestamp") AS t
             FROM hit_log)
SELECT topic, "partition", "offset",
       strftime(t, '%Y-%m-%d') AS f_date, strftime(t, '%Y%m%d') AS f_compact_date,
       strftime(t, '%Y%m%d%H%M%S') AS f_compact, strftime(t, '%Y-%m-%d %H:%M:%S') AS f_datetime,
       strftime(t, '%Y-%m-%d %H:%M:%S') || '.0' AS f_datetime_0,
       strftime(t, '%Y-%m-%d %H:%M') AS f_minute, strftime(t, '%Y/%m/%d %H:%M:%S') AS f_slash
FROM rec
"""

DAY_BOUNDS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset",
                    strftime(timezone('Asia/Shanghai', "timestamp"), '%Y-%m-%d') AS d FROM hit_log)
SELECT topic, "partition", "offset", d || ' 00:00:00' AS day_start, d || ' 23:59:59' AS day_end
FROM rec
"""

TITLE_BEHAVIOUR_COUNTS_SQL = _HITS + """
SELECT item, count(*) FILTER (WHERE key = 'click'::BLOB) AS clicks,
       count(*) FILTER (WHERE key = 'cart'::BLOB) AS carts,
       count(*) FILTER (WHERE key = 'buy'::BLOB) AS buys,
       count(*) FILTER (WHERE key IS NULL OR key NOT IN ('click'::BLOB, 'cart'::BLOB, 'buy'::BLOB))
         AS other,
       count(*) AS total
FROM hits GROUP BY item
"""

LATE_HITS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM hit_log),
s AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM rec)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_ms(seen) - epoch_ms("timestamp"))::BIGINT AS lateness_ms
FROM s WHERE epoch_ms(seen) - epoch_ms("timestamp") > 5000
"""

BOARD_CHANGES_SQL = f"""
WITH board AS ({BOARD_RANKING_SQL}),
next AS (SELECT window_start + INTERVAL 5 SECONDS AS window_start, item, rank FROM board)
SELECT window_start, item, n.rank AS old_rank, b.rank AS new_rank
FROM board b FULL OUTER JOIN next n USING (window_start, item)
WHERE b.rank IS DISTINCT FROM n.rank
"""

RISING_TITLES_SQL = _HITS + """,
counts AS (SELECT us // 600000000 AS w, item, count(*) AS hits FROM hits GROUP BY ALL)
SELECT make_timestamp(c.w * 600000000) AS window_start, c.item, c.hits, coalesce(p.hits, 0) AS previous
FROM counts c LEFT JOIN counts p ON p.item = c.item AND p.w = c.w - 1
WHERE c.hits >= 10 AND c.hits >= 3 * coalesce(p.hits, 0)
"""
