"""Expected-result SQL (DuckDB dialect) for the activity-log jobs.

Times are checked with an exact layout pattern before parsing, so lenient
forms are rejected, then read as Asia/Shanghai wall-clock time.
"""

_PARTS = """
WITH parts AS (SELECT line, string_split(line, ',') AS p FROM activity_lines)
"""


def _time(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN timezone('Asia/Shanghai', "
            f"try_strptime({expr}, '%Y-%m-%d%H:%M:%S')) END")


_TIMED = _PARTS + f""",
timed AS (SELECT p[1] AS user_id, p[8] AS province_code, {_time('p[29]')} AS ts FROM parts
          WHERE len(p) >= 29),
valid AS (SELECT * FROM timed WHERE ts IS NOT NULL)
"""

SPLIT_LOG_FIELDS_SQL = _PARTS + """
SELECT line, CASE WHEN len(p) <= 46 THEN p
                  ELSE list_concat(p[1:45], [array_to_string(p[46:], ',')]) END AS fields
FROM parts
"""

KEY_EVENTS_SQL = """
SELECT split_part(line, ',', 1) AS user_id, 1::INTEGER AS weight
FROM activity_lines WHERE line <> ''
"""

USER_ACTIVITY_COUNT_SQL = _TIMED + """,
starts AS (SELECT user_id, (epoch_us(ts) // 2000000 - i) * 2000000 AS s, epoch_us(ts) AS us
           FROM valid, range(3) r(i) WHERE user_id <> '')
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       user_id, count(*)::BIGINT AS count
FROM starts WHERE us < s + 5000000 GROUP BY ALL
"""

TUMBLING_ALL_SQL = _TIMED + """
SELECT make_timestamp(epoch_us(ts) // 2000000 * 2000000) AS window_start,
       make_timestamp(epoch_us(ts) // 2000000 * 2000000 + 2000000) AS window_end,
       list_sort(list(user_id)) AS user_ids
FROM valid GROUP BY ALL
"""

ACTIVITY_TYPED_TABLE_SQL = _PARTS + f"""
SELECT nullif(p[1], '') AS user_id, nullif(p[8], '') AS province_code,
       nullif(p[9], '') AS city_code, nullif(p[10], '') AS district_code,
       nullif(p[11], '') AS town_code,
       nullif(regexp_replace(p[12], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS province,
       nullif(regexp_replace(p[13], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS city,
       nullif(regexp_replace(p[14], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS district,
       nullif(regexp_replace(p[15], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS town,
       nullif(p[26], '') AS title, {_time('p[29]')} AS play_time, {_time('p[35]')} AS end_time,
       nullif(p[30], '') AS song, nullif(p[31], '') AS artist, nullif(p[32], '') AS image_url
FROM parts WHERE len(p) = 46
"""

PROVINCE_HOURLY_ACTIVITY_SQL = _TIMED + """
SELECT date_trunc('hour', ts) AS hour, v.province_code, c.name AS province_name,
       count(*) AS lines, count(DISTINCT nullif(v.user_id, '')) AS users
FROM valid v LEFT JOIN province_codes c ON v.province_code = c.province_code
GROUP BY ALL
"""

PARSE_TIME_COLUMNS_SQL = _PARTS + f"""
SELECT p[29] AS raw, {_time('p[29]')} AS ts, epoch_ms({_time('p[29]')}) AS epoch_ms
FROM parts WHERE len(p) >= 29
"""

VALIDATE_TIME_COLUMNS_SQL = _PARTS + f"""
SELECT line, coalesce(len(p) >= 35 AND {_time('p[29]')} IS NOT NULL
                      AND {_time('p[35]')} IS NOT NULL, false) AS valid
FROM parts
"""

PROVINCE_TOP_TITLES_SQL = _PARTS + """,
counts AS (SELECT p[8] AS province_code, p[26] AS title, count(*) AS lines FROM parts
           WHERE len(p) = 46 AND p[26] <> '' GROUP BY ALL)
SELECT province_code, rank::INTEGER AS rank, title, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY province_code ORDER BY lines DESC, title) AS rank
  FROM counts) WHERE rank <= 3
"""

KAFKA_STRING_SINK_SQL = """
SELECT 'activity' AS topic, NULL::BLOB AS key, line AS value FROM activity_lines WHERE line <> ''
"""

_VISITS = _PARTS + f""",
timed AS (SELECT p[1] AS user_id, nullif(p[26], '') AS title, {_time('p[29]')} AS ts FROM parts
          WHERE len(p) >= 29 AND p[1] <> ''),
marked AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts))
                              > 1800000000, true) AS opens
           FROM timed WHERE ts IS NOT NULL),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts
                                                 ROWS UNBOUNDED PRECEDING) AS no FROM marked)
"""

USER_SESSIONS_SQL = _VISITS + """
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lines,
       count(DISTINCT title) AS titles
FROM numbered GROUP BY user_id, no
"""

ALSO_VIEWED_TITLES_SQL = _PARTS + """,
viewed AS (SELECT DISTINCT p[1] AS user_id, p[26] AS title FROM parts
           WHERE len(p) = 46 AND p[1] <> '' AND p[26] <> ''),
pairs AS (SELECT a.title, b.title AS also_viewed, count(*) AS users
          FROM viewed a JOIN viewed b ON a.user_id = b.user_id AND a.title <> b.title GROUP BY ALL)
SELECT title, rank::INTEGER AS rank, also_viewed, users FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY users DESC, also_viewed) AS rank FROM pairs)
WHERE rank <= 3
"""

ACTIVITY_TO_CELLS_SQL = f"""
WITH rows AS ({ACTIVITY_TYPED_TABLE_SQL}),
cells AS (UNPIVOT (SELECT * EXCLUDE (end_time) FROM rows WHERE user_id IS NOT NULL AND play_time IS NOT NULL)
          ON COLUMNS(* EXCLUDE (user_id, play_time)) INTO NAME qualifier VALUE value)
SELECT user_id AS row_key, 'cf1' AS family, qualifier, value, epoch_ms(play_time) AS version FROM cells
QUALIFY row_number() OVER (PARTITION BY user_id, qualifier ORDER BY play_time DESC, value DESC) = 1
"""

REGION_TOTALS_SQL = _PARTS + """,
rows AS (SELECT p[8] AS province_code, p[9] AS city_code, p[10] AS district_code, p[11] AS town_code,
                nullif(p[1], '') AS u FROM parts WHERE len(p) = 46)
SELECT (4 - bit_count(grouping_id(province_code, city_code, district_code, town_code)))::INTEGER AS level,
       province_code, city_code, district_code, town_code, count(*) AS lines, count(DISTINCT u) AS users
FROM rows GROUP BY ROLLUP (province_code, city_code, district_code, town_code) HAVING count(*) > 0
"""

# Exact numbers of users of each two provinces on the day of the sale, for checking estimates.
SHARED_USERS_SQL = _TIMED + """,
seen AS (SELECT DISTINCT province_code, user_id FROM valid WHERE user_id <> ''
         AND ts >= TIMESTAMPTZ '2026-11-10 16:00:00+00' AND ts < TIMESTAMPTZ '2026-11-11 16:00:00+00'),
sizes AS (SELECT province_code, count(*) AS n FROM seen GROUP BY ALL),
shared AS (SELECT a.province_code AS a, b.province_code AS b, count(*) AS n FROM seen a JOIN seen b USING (user_id)
           WHERE a.province_code < b.province_code GROUP BY ALL)
SELECT x.province_code AS province_a, y.province_code AS province_b, x.n + y.n - coalesce(s.n, 0) AS users_either,
       coalesce(s.n, 0) AS users_both
FROM sizes x JOIN sizes y ON x.province_code < y.province_code
LEFT JOIN shared s ON s.a = x.province_code AND s.b = y.province_code
"""

# Titles viewed, and how many users went from one title straight on to another.
TITLE_STEPS_SQL = _PARTS + f""",
timed AS (SELECT DISTINCT p[1] AS user_id, p[26] AS title, {_time('p[29]')} AS ts FROM parts
          WHERE len(p) = 46 AND p[1] <> '' AND p[26] <> ''),
views AS (SELECT *, (SELECT min(l.ts) FROM timed l WHERE l.user_id = t.user_id AND l.ts > t.ts) AS later
          FROM timed t WHERE ts IS NOT NULL)
SELECT a.title, b.title AS onto, count(DISTINCT a.user_id) AS users
FROM views a LEFT JOIN views b ON b.user_id = a.user_id AND b.ts = a.later AND b.title <> a.title GROUP BY ALL
"""


def _longer_paths(k: int) -> str:
    """Paths of ``k`` titles, from common ones of one title less, with the earliest time they are complete."""
    return f""",
paths{k} AS (SELECT p.visit, list_append(p.path, v.title) AS path, min(v.ts) AS ts
           FROM paths{k - 1} p JOIN views v ON v.visit = p.visit AND v.ts > p.ts GROUP BY p.visit, p.path, v.title
           QUALIFY count(*) OVER (PARTITION BY list_append(p.path, v.title)) >= (SELECT least FROM bound))"""


TITLE_PATHS_SQL = _VISITS + """,
bound AS (SELECT greatest(2, count(DISTINCT (user_id, no)) / 20000) AS least FROM numbered),
views AS (SELECT DISTINCT (user_id, no) AS visit, ts, title FROM numbered WHERE title IS NOT NULL),
paths1 AS (SELECT visit, [title] AS path, min(ts) AS ts FROM views GROUP BY visit, title)""" + "".join(
    _longer_paths(k) for k in range(2, 6)) + """
SELECT path, count(*) AS visits FROM (
  """ + " UNION ALL ".join(f"SELECT path FROM paths{k}" for k in range(2, 6)) + """) GROUP BY path
"""
