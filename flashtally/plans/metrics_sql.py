"""Expected-result SQL (DuckDB dialect) for the metric jobs."""

_POINTS = """
WITH rec AS (SELECT DISTINCT * FROM metric_log),
parsed AS (SELECT topic, "partition", "offset", "timestamp" AS arrival, decode(value) AS p FROM rec
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
points AS (
  SELECT topic, "partition", "offset", arrival,
    CASE WHEN json_type(p, '$.name') = 'VARCHAR' THEN json_extract_string(p, '$.name') END AS name,
    CASE WHEN json_type(p, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(p, '$.timestamp') AS BIGINT)
         WHEN json_type(p, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(p, '$.timestamp'), '-?[0-9]+')
         THEN CAST(json_extract_string(p, '$.timestamp') AS BIGINT) END AS ts_ms,
    CASE WHEN json_type(p, '$.tags') = 'OBJECT' THEN json_extract_string(p, '$.tags.host') END AS host,
    CASE WHEN json_type(p, '$.fields') = 'OBJECT' AND json_type(p, '$.fields.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(p, '$.fields.value') AS DOUBLE) END AS value
  FROM parsed)
"""

TRUNCATE_TIME_COLUMNS_SQL = _POINTS + """
SELECT topic, "partition", "offset", ts_ms AS timestamp_ms, ts_ms - (ts_ms % 1000 + 1000) % 1000 AS second_ms
FROM points WHERE ts_ms IS NOT NULL
"""

METRIC_MINUTE_STATS_SQL = _POINTS + """
SELECT make_timestamp((ts_ms * 1000) // 60000000 * 60000000) AS window_start, name, host,
       count(*) AS points, avg(value) AS value_avg, max(value) AS value_max
FROM points WHERE ts_ms IS NOT NULL GROUP BY ALL
"""

ARRIVAL_TIME_WINDOW_SQL = _POINTS + """
SELECT make_timestamp(epoch_us(arrival) // 60000000 * 60000000) AS window_start,
       make_timestamp(epoch_us(arrival) // 60000000 * 60000000 + 60000000) AS window_end,
       name, count(*) AS count
FROM points GROUP BY ALL
"""

METRIC_POINTS_SQL = _POINTS + """
SELECT topic, "partition", "offset", name, ts_ms AS "timestamp", host, value FROM points
"""

HOST_SILENCES_SQL = _POINTS + """,
times AS (SELECT DISTINCT host, ts_ms FROM points WHERE host IS NOT NULL AND ts_ms IS NOT NULL),
pairs AS (SELECT host, ts_ms AS last_seen, lead(ts_ms) OVER (PARTITION BY host ORDER BY ts_ms) AS seen_again
          FROM times)
SELECT *, coalesce(seen_again, (SELECT max(ts_ms) FROM times)) - last_seen AS silent_ms
FROM pairs WHERE silent_ms > 600000
"""

HITS_DURING_SILENCES_SQL = f"""
WITH hits AS (SELECT epoch_ms("timestamp") AS ms FROM (SELECT DISTINCT * FROM hit_log) WHERE value IS NOT NULL)
SELECT s.*, (SELECT count(*) FROM hits WHERE ms > s.last_seen AND CASE WHEN s.seen_again IS NULL
             THEN ms <= s.last_seen + s.silent_ms ELSE ms < s.seen_again END) AS hits
FROM ({HOST_SILENCES_SQL}) s
"""

METRIC_OUTLIERS_SQL = _POINTS + """,
bounds AS (SELECT name, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3
           FROM points WHERE value IS NOT NULL GROUP BY name),
fences AS (SELECT name, round(q1 - 3 * (q3 - q1), 6) AS low, round(q3 + 3 * (q3 - q1), 6) AS high FROM bounds)
SELECT topic, "partition", "offset", p.name, host, ts_ms AS "timestamp", value, low, high
FROM points p JOIN fences f ON p.name IS NOT DISTINCT FROM f.name WHERE value < low OR value > high
"""

HITS_NEAR_METRICS_SQL = _POINTS + """,
traffic AS (SELECT epoch_ms("timestamp") // 1000 * 1000 AS second_ms, count(*) AS hits
            FROM (SELECT DISTINCT * FROM hit_log) WHERE value IS NOT NULL GROUP BY ALL),
timed AS (SELECT *, ts_ms - (ts_ms % 1000 + 1000) % 1000 AS second_ms FROM points WHERE ts_ms IS NOT NULL)
SELECT topic, "partition", "offset", name, host, t.second_ms, value, coalesce(hits, 0) AS hits
FROM timed t LEFT JOIN traffic USING (second_ms)
"""
