"""Expected-result SQL (DuckDB dialect) for the product jobs."""


def _int(member: str, kind: str = "BIGINT") -> str:
    return (f"CASE WHEN json_type(p, '$.{member}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(p, '$.{member}') AS {kind}) "
            f"WHEN json_type(p, '$.{member}') = 'VARCHAR' AND "
            f"regexp_full_match(json_extract_string(p, '$.{member}'), '-?[0-9]+') "
            f"THEN CAST(json_extract_string(p, '$.{member}') AS {kind}) END AS \"{member}\"")


def _text(member: str) -> str:
    return (f"CASE WHEN json_type(p, '$.{member}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN json_extract_string(p, '$.{member}') END AS \"{member}\"")


_EVENTS = f"""
WITH rec AS (SELECT DISTINCT * FROM product_log),
parsed AS (SELECT "partition", "offset", decode(value) AS p FROM rec
           WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
events AS (SELECT "partition", "offset", {_int('id')}, {_int('categoryId')}, {_text('code')},
    {_int('shopId')}, {_text('shopName')}, {_int('brandId')}, {_text('brandName')}, {_text('name')},
    {_text('imageUrl')}, {_int('status', 'INTEGER')}, {_int('type', 'INTEGER')},
    CASE WHEN json_type(p, '$.tags') = 'ARRAY' THEN CAST(json_extract(p, '$.tags') AS VARCHAR[]) END AS tags,
    {_int('price')}
  FROM parsed),
latest AS (SELECT * EXCLUDE ("partition") FROM events WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) = 1)
"""

DECODE_RECORDS_SQL = _EVENTS + "SELECT * FROM events"

PRODUCT_LATEST_STATE_SQL = _EVENTS + """
SELECT id, "offset", categoryId, code, shopId, shopName, brandId, brandName, name, imageUrl,
       status, type, tags, price FROM latest
"""

LISTED_PRODUCTS_BY_SHOP_SQL = _EVENTS + """
SELECT shopId, count(*) AS listed, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price
FROM latest WHERE status = 1 GROUP BY shopId
"""

PRODUCT_TABLE_MERGE_SQL = _EVENTS + """,
stamped AS (SELECT e.*, r."timestamp" >= TIMESTAMPTZ '2026-11-11 00:00:00+00' AS fresh
            FROM events e JOIN rec r USING ("partition", "offset") WHERE id IS NOT NULL),
newest AS (SELECT * FROM stamped
           QUALIFY row_number() OVER (PARTITION BY id, fresh ORDER BY "offset" DESC) = 1)
SELECT n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS change, n."offset",
       o.status AS old_status, n.status AS new_status, o.price AS old_price, n.price AS new_price
FROM (SELECT * FROM newest WHERE fresh) n LEFT JOIN (SELECT * FROM newest WHERE NOT fresh) o USING (id)
WHERE o.id IS NULL OR n."offset" > o."offset"
"""

PRODUCT_HISTORY_SQL = _EVENTS + """,
stamped AS (SELECT e.*, r."timestamp" AS t FROM events e JOIN rec r USING ("partition", "offset") WHERE id IS NOT NULL),
states AS (SELECT m.id, m.t, arg_max({'name': name, 'shopId': shopId, 'status': status, 'price': price}, s."offset") AS s
           FROM (SELECT DISTINCT id, t FROM stamped) m JOIN stamped s ON s.id = m.id AND s.t <= m.t GROUP BY ALL),
changes AS (SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY t)
            QUALIFY row_number() OVER w = 1 OR s IS DISTINCT FROM lag(s) OVER w)
SELECT id, t AS valid_from, lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to,
       s.name AS name, s.shopId AS "shopId", s.status AS status, s.price AS price
FROM changes
"""
