"""Expected-result SQL (DuckDB dialect) for the jobs on titles and offers."""

from flashtally.plans.products_sql import PRODUCT_HISTORY_SQL, PRODUCT_LATEST_STATE_SQL

TITLE_OFFERS_SQL = f"""
WITH demand AS (SELECT decode(value) AS item, count(*) AS hits FROM (SELECT DISTINCT * FROM hit_log)
                WHERE value IS NOT NULL GROUP BY ALL),
listed AS (SELECT * FROM ({PRODUCT_LATEST_STATE_SQL}) WHERE status = 1),
best AS (SELECT * FROM listed WHERE price IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY name ORDER BY price, id) = 1)
SELECT d.item, d.hits, (SELECT count(*) FROM listed l WHERE l.name = d.item) AS offers,
       b.price AS lowest_price, b.id AS product_id, b.shopId AS shop_id
FROM demand d LEFT JOIN best b ON b.name = d.item
"""

PRICE_AT_HIT_SQL = f"""
WITH hits AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS item FROM hit_log
              WHERE value IS NOT NULL),
found AS (SELECT t.*, h.id, h.status = 1 AS listed, h.price FROM hits t LEFT JOIN ({PRODUCT_HISTORY_SQL}) h
          ON h.name = t.item AND h.valid_from <= t."timestamp" AND (h.valid_to IS NULL OR t."timestamp" < h.valid_to))
SELECT topic, "partition", "offset", "timestamp", item, count(id) AS products, count(*) FILTER (WHERE listed) AS offers,
       min(price) FILTER (WHERE listed) AS price,
       (min({{'p': price, 'i': id}}) FILTER (WHERE listed AND price IS NOT NULL)).i AS product_id
FROM found GROUP BY ALL
"""
