"""Expected-result SQL (DuckDB dialect) for the article document jobs."""

_DOCS = """
WITH parsed AS (SELECT doc FROM article_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
docs AS (SELECT DISTINCT ON (doc_id) doc_id, doc FROM (
           SELECT CASE WHEN json_type(doc, '$._id') = 'VARCHAR'
                       THEN json_extract_string(doc, '$._id') END AS doc_id, doc FROM parsed)),
bodies AS (SELECT doc_id, CASE WHEN json_type(doc, '$.body') = 'VARCHAR'
                               THEN json_extract_string(doc, '$.body') END AS body FROM docs)
"""

_LOWER_WORDS = _DOCS + """,
pieces AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(body), '[^A-Za-z0-9_]+'),
                                      lambda x: x <> '') AS ws FROM bodies WHERE body IS NOT NULL),
counts AS (SELECT w AS word, count(*) AS frequency FROM (SELECT unnest(ws) AS w FROM pieces)
           GROUP BY ALL)
"""

WORD_COUNT_SQL = _LOWER_WORDS + "SELECT word, frequency FROM counts"

WORD_COUNT_SQL_SQL = _DOCS + """,
trimmed AS (SELECT regexp_replace(body, '[^A-Za-z0-9_]+$', '') AS t FROM bodies
            WHERE body IS NOT NULL)
SELECT w AS word, count(*)::BIGINT AS frequency
FROM (SELECT unnest(regexp_split_to_array(t, '[^A-Za-z0-9_]+')) AS w FROM trimmed WHERE t <> '')
GROUP BY ALL
"""

TOKENIZE_SQL = _LOWER_WORDS + """
SELECT doc_id, (i - 1)::INTEGER AS pos, ws[i] AS word
FROM pieces, range(1, len(ws) + 1) r(i)
"""

WORD_COUNT_TO_CELLS_SQL = _LOWER_WORDS + """
SELECT word AS row_key, 'info_sink' AS family, 'bar_sink' AS qualifier,
       CAST(frequency AS VARCHAR) AS value FROM counts
"""

_WEB_2016 = """
  (json_type(doc, '$.source') = 'VARCHAR' AND json_extract_string(doc, '$.source') = 'web')
  AND (json_type(doc, '$.year') = 'VARCHAR' AND starts_with(json_extract_string(doc, '$.year'), '2016'))
"""

DOCUMENT_COUNT_SQL = _DOCS + f"SELECT count(*) AS n FROM docs WHERE {_WEB_2016}"

SOURCE_YEAR_FILTER_SQL = _DOCS + f"SELECT doc_id, doc FROM docs WHERE {_WEB_2016}"

DOCUMENT_APPEND_SQL = """
WITH parsed AS (SELECT doc FROM article_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
SELECT CASE WHEN json_type(doc, '$.ip') = 'VARCHAR' THEN json_extract_string(doc, '$.ip') END AS IP,
       CASE WHEN json_type(doc, '$.time') = 'VARCHAR' THEN json_extract_string(doc, '$.time') END
         AS "Time"
FROM parsed
"""

DOCUMENT_TYPED_TABLE_SQL = _DOCS + """
SELECT doc_id,
  CASE WHEN json_type(doc, '$.source') = 'VARCHAR' THEN json_extract_string(doc, '$.source') END AS source,
  CASE WHEN json_type(doc, '$.year') = 'VARCHAR' THEN json_extract_string(doc, '$.year')
       WHEN json_type(doc, '$.year') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(doc, '$.year')
       END AS year_text,
  CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN json_extract_string(doc, '$.title') END AS title,
  CASE WHEN json_type(doc, '$.body') = 'VARCHAR' THEN json_extract_string(doc, '$.body') END AS body,
  CASE WHEN json_type(doc, '$.views') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.views') AS BIGINT) END
    AS views,
  CASE WHEN json_type(doc, '$.ip') = 'VARCHAR' THEN json_extract_string(doc, '$.ip') END AS ip,
  CASE WHEN json_type(doc, '$.time') = 'VARCHAR'
       AND regexp_full_match(json_extract_string(doc, '$.time'),
                             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(json_extract_string(doc, '$.time'), '%Y-%m-%d %H:%M:%S') END AS "time",
  CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN CAST(json_extract(doc, '$.tags') AS VARCHAR[]) END
    AS tags
FROM docs
"""

ARTICLE_SEARCH_SQL = _DOCS + """,
texts AS (SELECT doc_id, concat_ws(' ', CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN json_extract_string(doc, '$.title') END,
                                   CASE WHEN json_type(doc, '$.body') = 'VARCHAR' THEN json_extract_string(doc, '$.body') END) AS t
          FROM docs),
split AS (SELECT doc_id, list_transform(regexp_extract_all(t, '[\\p{L}\\p{N}]+'), lambda w: lower(w)) AS ws FROM texts),
totals AS (SELECT count(*) AS every, avg(len(ws)) AS mean FROM split),
counts AS (SELECT doc_id, l, w, count(*) AS f FROM (SELECT doc_id, len(ws) AS l, unnest(ws) AS w FROM split) GROUP BY ALL),
asked AS (SELECT DISTINCT name AS title, unnest(list_transform(regexp_extract_all(name, '[\\p{L}\\p{N}]+'), lambda w: lower(w))) AS w
          FROM book_tally),
rare AS (SELECT w, ln(1 + (every - count(*) + 0.5) / (count(*) + 0.5)) AS r FROM counts, totals GROUP BY w, every),
scores AS (SELECT title, doc_id, round(sum(r * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
           FROM asked JOIN counts USING (w) JOIN rare USING (w), totals GROUP BY ALL)
SELECT title, (row_number() OVER (PARTITION BY title ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores QUALIFY rank <= 3
"""
