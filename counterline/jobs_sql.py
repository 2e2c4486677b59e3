"""DuckDB SQL stating what each job returns, over views named after the shop tables.

These are independent restatements used by the test-suite to check the Spark
jobs; they use the same default parameters as ``counterline.jobs``.  Times are
compared as UTC instants.
"""

from counterline.jobs import AS_OF, EMAILS, END, IMAGE_BASE_URL, LOCATION_IDS, SALE_IDS, START

_D = "(SELECT * FROM pos_sales QUALIFY row_number() OVER (PARTITION BY id) = 1)"


def _ts(day: str) -> str:
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


_UTC_DATE = "CAST(timezone('UTC', created_at) AS DATE)"

SALES_TODAY = f"""
SELECT count(*)::BIGINT AS transaction_count, CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS total_revenue
FROM {_D} s WHERE {_UTC_DATE} = DATE '{AS_OF}'
"""

SALES_WEEK = f"""
SELECT count(*)::BIGINT AS transaction_count, CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS total_revenue
FROM {_D} s WHERE created_at >= timezone('UTC', CAST(date_trunc('week', DATE '{AS_OF}') AS TIMESTAMP))
"""

SALES_MONTH = f"""
SELECT count(*)::BIGINT AS transaction_count, CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS total_revenue
FROM {_D} s WHERE created_at >= timezone('UTC', CAST(date_trunc('month', DATE '{AS_OF}') AS TIMESTAMP))
"""

INVENTORY_VALUE = """
SELECT CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(33,2)) AS total_value FROM stock_items
"""

PAYMENT_MIX_TODAY = f"""
SELECT payment_method, payment_bank, count(*)::BIGINT AS count, CAST(sum(total) AS DECIMAL(22,2)) AS total
FROM {_D} s WHERE {_UTC_DATE} = DATE '{AS_OF}' GROUP BY 1, 2
"""

_RANGE = f"created_at >= {_ts(START)} AND created_at <= {_ts(END)}"

PAYMENT_MIX_RANGE = f"""
SELECT payment_method, payment_bank, count(*)::BIGINT AS count, CAST(sum(total) AS DECIMAL(22,2)) AS total
FROM {_D} s WHERE {_RANGE} GROUP BY 1, 2
"""

SALES_DAILY = f"""
SELECT {_UTC_DATE} AS date, count(*)::BIGINT AS transaction_count, CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM {_D} s WHERE {_RANGE} GROUP BY 1 ORDER BY 1
"""

SALES_SUMMARY = f"""
SELECT count(*)::BIGINT AS total_transactions, CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS total_revenue,
       CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(total), 0) AS DOUBLE) / count(*) ELSE 0.0 END AS avg_order_value
FROM {_D} s WHERE {_RANGE}
"""

# Basket lines: element text as written, numbers read from their text.
_LINES = """
SELECT s.id AS sale_id, s.created_at, CAST(e.pos - 1 AS INTEGER) AS pos,
       CASE WHEN json_type(e.el) = 'OBJECT' AND json_type(e.el, '$.id') <> 'NULL' THEN json_extract_string(e.el, '$.id') END AS product_id,
       CASE WHEN json_type(e.el) = 'OBJECT' AND json_type(e.el, '$.name') <> 'NULL' THEN json_extract_string(e.el, '$.name') END AS product_name,
       CASE WHEN regexp_full_match(json_extract_string(e.el, '$.qty'), '\\s*[+-]?[0-9]+\\s*')
            THEN TRY_CAST(trim(json_extract_string(e.el, '$.qty')) AS INTEGER) END AS qty,
       CASE WHEN regexp_full_match(json_extract_string(e.el, '$.price'), '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
            THEN TRY_CAST(trim(json_extract_string(e.el, '$.price')) AS DECIMAL(18,6)) END AS price
FROM {src} s,
     LATERAL (SELECT unnest(CAST(json_extract(s.items, '$[*]') AS JSON[])) AS el,
                     generate_subscripts(CAST(json_extract(s.items, '$[*]') AS JSON[]), 1) AS pos) e
WHERE json_valid(s.items) AND json_type(s.items) = 'ARRAY'
"""

SALE_LINES = _LINES.format(src=_D)

PRODUCT_SALES = f"""
SELECT product_name, product_id, CAST(sum(qty) AS BIGINT) AS total_sold,
       CAST(sum(qty * price) AS DECIMAL(38,6)) AS revenue
FROM ({_LINES.format(src=_D)}) l
WHERE created_at >= timezone('UTC', CAST(date_trunc('month', DATE '{AS_OF}') AS TIMESTAMP))
GROUP BY 1, 2
"""

TOP_PRODUCTS_REPORT = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sold DESC NULLS FIRST, product_id ASC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, product_name, total_sold, revenue
FROM ({PRODUCT_SALES}) p
ORDER BY rank LIMIT 10
"""

CASHIER_PERFORMANCE_REPORT = f"""
WITH s AS (SELECT * FROM {_D} x WHERE {_RANGE}),
     a AS (SELECT cashier_id, count(*) AS n, sum(total) AS rev, min(created_at) AS f, max(created_at) AS l
           FROM s GROUP BY 1)
SELECT u.id, u.email, u.role, CAST(coalesce(a.n, 0) AS BIGINT) AS total_transactions,
       CAST(coalesce(a.rev, 0) AS DECIMAL(22,2)) AS total_revenue,
       CASE WHEN coalesce(a.n, 0) > 0 THEN CAST(a.rev AS DOUBLE) / a.n ELSE 0.0 END AS avg_transaction_value,
       a.f AS first_sale, a.l AS last_sale
FROM staff u LEFT JOIN a ON a.cashier_id = u.id
ORDER BY total_revenue DESC, u.id
"""

STORE_DAILY_SALES = f"""
SELECT s.location_id, {_UTC_DATE} AS date, l.name AS location_name, count(*)::BIGINT AS transaction_count,
       CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM {_D} s LEFT JOIN shop_locations l ON l.id = s.location_id
WHERE {_RANGE} GROUP BY 1, 2, 3
"""

LOCATION_USAGE = f"""
SELECT l.id, l.name,
       (SELECT count(DISTINCT s.id) FROM pos_sales s WHERE s.location_id = l.id)::BIGINT AS sales_count,
       (SELECT count(*) FROM stock_items i WHERE i.location_id = l.id)::BIGINT AS items_count
FROM shop_locations l
"""

SETTINGS_CURRENT = """
SELECT * FROM shop_settings ORDER BY id DESC LIMIT 1
"""

_CUR_THRESHOLD = ("(CASE WHEN (SELECT count(*) FROM shop_settings) = 0 THEN 5 ELSE "
                  "(SELECT low_stock_threshold FROM shop_settings ORDER BY id DESC LIMIT 1) END)")

ITEMS_LOW_STOCK = f"""
SELECT i.*, l.name AS location_name FROM stock_items i LEFT JOIN shop_locations l ON l.id = i.location_id
WHERE i.quantity > 0 AND i.quantity < {_CUR_THRESHOLD}
ORDER BY i.quantity, i.id
"""

ITEMS_CASHIER_VIEW = """
SELECT i.id, i.name, i.description, i.price, i.quantity, i.size, i.image_url, i.location_id, i.created_at,
       l.name AS location_name
FROM stock_items i LEFT JOIN shop_locations l ON l.id = i.location_id
ORDER BY i.created_at DESC NULLS FIRST, i.id
"""

ITEMS_OUT_OF_STOCK = """
SELECT id, name, quantity, price FROM stock_items WHERE quantity = 0 ORDER BY name ASC NULLS LAST, id
"""

LOW_STOCK_TOP = f"""
SELECT CAST(row_number() OVER (ORDER BY quantity, id) AS INTEGER) AS rank, id, name, quantity, price
FROM stock_items WHERE quantity > 0 AND quantity < {_CUR_THRESHOLD}
ORDER BY quantity, id LIMIT 10
"""

ITEMS_CATALOG = """
SELECT i.*, l.name AS location_name FROM stock_items i LEFT JOIN shop_locations l ON l.id = i.location_id
ORDER BY i.created_at DESC NULLS FIRST, i.id
"""

OFFERS_ENRICHED = """
SELECT o.*, u.name AS cashier_name, u.surname AS cashier_surname, u.email AS cashier_email
FROM shop_offers o LEFT JOIN staff u ON u.id = o.cashier_id
ORDER BY o.created_at DESC NULLS FIRST, o.id
"""

_ENRICHED = f"""
SELECT s.id, s.cashier_id, s.items, s.total, s.payment_method, s.payment_bank, s.location_id,
       s.served_by_cashier_id, s.partner_cashier_id, s.created_at,
       c.email AS cashier_email, c.name AS cashier_name, c.surname AS cashier_surname,
       v.email AS served_by_email, v.name AS served_by_name, v.surname AS served_by_surname,
       p.email AS partner_email, p.name AS partner_name, p.surname AS partner_surname,
       l.name AS location_name
FROM {_D} s
JOIN staff c ON c.id = s.cashier_id
JOIN staff v ON v.id = s.served_by_cashier_id
LEFT JOIN staff p ON p.id = s.partner_cashier_id
JOIN shop_locations l ON l.id = s.location_id
"""

SALES_ENRICHED = _ENRICHED + " ORDER BY s.created_at DESC, s.id DESC"

SALES_SEARCH = (_ENRICHED + f" WHERE s.payment_method = 'cash' AND s.created_at >= {_ts(START)}"
                f" AND s.created_at <= {_ts(END)} ORDER BY s.created_at DESC, s.id DESC")

SALE_DETAIL = _ENRICHED + f" WHERE s.id IN ({', '.join(str(i) for i in SALE_IDS)})"

SALES_HISTORY = f"""
SELECT s.id, s.total, s.payment_method, s.created_at, s.items, u.email AS cashier_email
FROM {_D} s LEFT JOIN staff u ON u.id = s.cashier_id ORDER BY s.created_at DESC, s.id DESC
"""

ORPHAN_SALES_AUDIT = f"""
SELECT * FROM (
  SELECT s.id, s.created_at, s.total,
         s.cashier_id NOT IN (SELECT id FROM staff) AS missing_cashier,
         s.served_by_cashier_id IS NULL OR s.served_by_cashier_id NOT IN (SELECT id FROM staff) AS missing_server,
         s.location_id IS NULL OR s.location_id NOT IN (SELECT id FROM shop_locations) AS missing_location,
         s.cashier_id IN (SELECT id FROM staff) AS in_export
  FROM {_D} s) x
WHERE missing_cashier OR missing_server OR missing_location
"""

USERS_LIST = """
SELECT id, email, role, name, surname, created_at FROM staff ORDER BY created_at DESC NULLS FIRST, id
"""

CASHIER_DIRECTORY = """
SELECT id, email, role, name, surname FROM staff
ORDER BY name ASC NULLS LAST, surname ASC NULLS LAST, email ASC NULLS LAST, id
"""

LOCATIONS_LIST = """
SELECT id, name FROM shop_locations ORDER BY name, id
"""

LOCATION_BY_ID = f"""
SELECT id, name FROM shop_locations WHERE id IN ({', '.join(str(i) for i in LOCATION_IDS)})
"""

USER_BY_EMAIL = """
SELECT id, email, role, name, surname FROM staff WHERE email IN ({})
""".format(", ".join("'" + e.replace("'", "''") + "'" for e in EMAILS))

PAYMENT_NORMALIZE = f"""
SELECT id,
       CASE WHEN payment_method = 'card' THEN 'card' ELSE 'cash' END AS payment_method,
       CASE WHEN payment_method = 'card' AND payment_bank IS NOT NULL AND payment_bank <> '' THEN upper(payment_bank)
       END AS payment_bank
FROM {_D} s
"""

REQUESTS_AUTHORIZE = """
SELECT seq, kind, actor_role,
       coalesce(kind = 'user_register' OR actor_role = 'admin'
                OR (actor_role = 'cashier' AND kind IN ('sale_create', 'offer_create')), false) AS allowed
FROM change_requests
"""

IMAGES_VALIDATE = """
SELECT seq, item_id,
       mime_type IN ('image/jpeg', 'image/jpg', 'image/png', 'image/gif', 'image/webp') AND size_bytes <= 5242880
         AS accepted,
       CASE WHEN mime_type NOT IN ('image/jpeg', 'image/jpg', 'image/png', 'image/gif', 'image/webp') THEN 'bad_type'
            WHEN size_bytes > 5242880 THEN 'too_large' END AS reason
FROM image_uploads
"""

REQUEST_INGEST = """
SELECT r.seq, r.ts, r.kind, r.actor_id, r.actor_role, r.target_id,
       coalesce(json_type(CASE WHEN json_valid(r.body) THEN r.body END) = 'OBJECT', false) AS parsed_ok,
       CASE WHEN json_type(CASE WHEN json_valid(r.body) THEN r.body END) = 'OBJECT'
            THEN list_sort(list_distinct(json_keys(CASE WHEN json_valid(r.body) THEN r.body END))) END AS fields,
       (SELECT max(e.seq) FROM change_requests e
        WHERE e.kind = r.kind AND e.body = r.body AND e.actor_id IS NOT DISTINCT FROM r.actor_id
          AND e.target_id IS NOT DISTINCT FROM r.target_id AND e.seq < r.seq
          AND abs(epoch_us(e.ts) - epoch_us(r.ts)) <= 60000000) AS duplicate_of
FROM change_requests r
"""

SALES_INGEST = f"""
SELECT id, cashier_id, items, total, payment_method, payment_bank, location_id, served_by_cashier_id,
       partner_cashier_id, created_at, {_UTC_DATE} AS sale_date,
       coalesce(json_type(CASE WHEN json_valid(items) THEN items END) = 'ARRAY'
                AND NOT EXISTS (SELECT 1 FROM unnest(CAST(json_extract(CASE WHEN json_valid(items) THEN items END,
                                                                       '$[*]') AS JSON[])) t(el)
                                WHERE json_type(el) <> 'OBJECT'), false) AS basket_ok
FROM {_D} s
"""

_EXPORT_ELEMENT = """
(CASE WHEN json_extract(el, '$.{f}') IS NULL THEN 'undefined'
      WHEN json_type(el, '$.{f}') = 'NULL' THEN 'null'
      ELSE json_extract_string(el, '$.{f}') END)
"""

SALES_CSV_EXPORT = f"""
SELECT s.id AS ID, strftime(timezone('UTC', s.created_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS Date, u.email AS Cashier,
       s.payment_method AS Payment_Method,
       CASE WHEN s.payment_bank IS NULL OR s.payment_bank = '' THEN 'N/A' ELSE s.payment_bank END AS Bank,
       CAST(s.total AS VARCHAR) AS Total,
       coalesce(CASE WHEN json_type(CASE WHEN json_valid(s.items) THEN s.items END) = 'ARRAY' THEN
         (SELECT coalesce(string_agg({_EXPORT_ELEMENT.format(f='name')} || ' (' || {_EXPORT_ELEMENT.format(f='qty')} || ')',
                                     '; ' ORDER BY pos), '')
          FROM (SELECT unnest(CAST(json_extract(CASE WHEN json_valid(s.items) THEN s.items END, '$[*]') AS JSON[])) AS el,
                       generate_subscripts(CAST(json_extract(CASE WHEN json_valid(s.items) THEN s.items END, '$[*]')
                                                AS JSON[]), 1) AS pos))
       END, '') AS Items
FROM {_D} s JOIN staff u ON u.id = s.cashier_id
WHERE s.created_at >= {_ts(START)} AND s.created_at <= {_ts(END)}
ORDER BY s.created_at DESC, s.id DESC
"""

TOP_PRODUCTS_APPROX = f"""
SELECT product_id, product_name, CAST(sum(qty) AS BIGINT) AS est_sold
FROM ({_LINES.format(src=_D)}) l WHERE qty IS NOT NULL
GROUP BY 1, 2 ORDER BY est_sold DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST LIMIT 10
"""

SERVED_BY_PERFORMANCE = f"""
WITH s AS (SELECT * FROM {_D} x WHERE {_RANGE} AND served_by_cashier_id IS NOT NULL),
     a AS (SELECT served_by_cashier_id AS sid, count(*) AS n, sum(total) AS rev, min(created_at) AS f,
                  max(created_at) AS l
           FROM s GROUP BY 1)
SELECT u.id, u.email, u.role, CAST(coalesce(a.n, 0) AS BIGINT) AS total_transactions,
       CAST(coalesce(a.rev, 0) AS DECIMAL(22,2)) AS total_revenue,
       CASE WHEN coalesce(a.n, 0) > 0 THEN CAST(a.rev AS DOUBLE) / a.n ELSE 0.0 END AS avg_transaction_value,
       a.f AS first_sale, a.l AS last_sale
FROM staff u LEFT JOIN a ON a.sid = u.id
ORDER BY total_revenue DESC, u.id
"""

OFFERS_SUMMARY = f"""
WITH units AS (SELECT sale_id AS id, sum(qty) AS units FROM ({_LINES.format(src="shop_offers")}) l GROUP BY 1)
SELECT lower(trim(o.from_shop)) AS shop_key, o.status, count(*)::BIGINT AS offers,
       CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units, min(o.created_at) AS first_offer,
       max(o.created_at) AS last_offer
FROM shop_offers o LEFT JOIN units u ON u.id = o.id
GROUP BY 1, 2
"""

# Deletions: the first admin delete of an existing row removes it; later ones are 404.
ITEMS_DELETE = """
SELECT * FROM stock_items
WHERE id NOT IN (SELECT target_id FROM change_requests
                 WHERE kind = 'item_delete' AND actor_role = 'admin' AND target_id IS NOT NULL)
"""

USERS_DELETE = """
SELECT * FROM staff
WHERE id NOT IN (SELECT target_id FROM change_requests
                 WHERE kind = 'user_delete' AND actor_role = 'admin' AND target_id IS NOT NULL)
"""

LOCATIONS_DELETE = """
SELECT * FROM shop_locations
WHERE id NOT IN (SELECT target_id FROM change_requests
                 WHERE kind = 'location_delete' AND actor_role = 'admin' AND target_id IS NOT NULL
                   AND target_id NOT IN (SELECT location_id FROM pos_sales WHERE location_id IS NOT NULL)
                   AND target_id NOT IN (SELECT location_id FROM stock_items WHERE location_id IS NOT NULL))
"""

IMAGE_INTAKE = f"""
WITH accepted AS (
  SELECT u.seq, u.item_id,
         'items/' || CAST(epoch_us(u.ts) // 1000 AS VARCHAR) || '-' ||
         substr(sha256(concat_ws('|', CAST(u.seq AS VARCHAR), u.path, u.original_name)), 1, 10) || '.' ||
         regexp_extract(u.original_name, '[^.]*$') AS key
  FROM image_uploads u
  WHERE u.mime_type IN ('image/jpeg', 'image/jpg', 'image/png', 'image/gif', 'image/webp')
    AND u.size_bytes BETWEEN 0 AND 5242880
    AND u.item_id IN (SELECT id FROM stock_items)),
newest AS (SELECT item_id, arg_max(key, seq) AS key FROM accepted GROUP BY item_id)
SELECT i.id, coalesce('{IMAGE_BASE_URL}/' || n.key, i.image_url) AS image_url
FROM stock_items i LEFT JOIN newest n ON n.item_id = i.id
"""


def _truthy_sql(doc: str, path: str) -> str:
    """JavaScript truthiness of a JSON value at ``path`` (absent counts as falsy)."""
    v = f"json_extract({doc}, '{path}')"
    return (f"(CASE WHEN {v} IS NULL THEN false "
            f"WHEN json_type({v}) = 'NULL' THEN false "
            f"WHEN json_type({v}) = 'VARCHAR' THEN json_extract_string({doc}, '{path}') <> '' "
            f"WHEN json_type({v}) = 'BOOLEAN' THEN json_extract_string({doc}, '{path}') = 'true' "
            f"WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(CAST({v} AS VARCHAR) AS DOUBLE) <> 0 "
            f"ELSE true END)")


_OBJ = "(CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END)"

SALES_VALIDATE = f"""
WITH r AS (SELECT seq, {_OBJ} AS b FROM change_requests WHERE kind = 'sale_create'),
h AS (
  SELECT seq, b,
         CASE WHEN b IS NULL THEN 'bad_body'
              WHEN coalesce(json_type(b, '$.items') <> 'ARRAY' OR json_array_length(b, '$.items') = 0, true)
                THEN 'no_items'
              WHEN NOT {_truthy_sql('b', '$.total')} OR NOT {_truthy_sql('b', '$.payment_method')}
                THEN 'no_total_or_method'
              WHEN NOT {_truthy_sql('b', '$.location_id')} OR NOT {_truthy_sql('b', '$.served_by_cashier_id')}
                THEN 'no_location_or_server'
         END AS hstatus
  FROM r),
l AS (
  SELECT h.seq, e.pos - 1 AS pos,
         NOT ({_truthy_sql('e.el', '$.id')}
              AND coalesce(regexp_full_match(json_extract_string(e.el, '$.qty'), '\\s*[+-]?[0-9]+\\s*')
                           AND TRY_CAST(trim(json_extract_string(e.el, '$.qty')) AS BIGINT) > 0, false)) AS bad
  FROM h, LATERAL (SELECT unnest(CAST(json_extract(h.b, '$.items[*]') AS JSON[])) AS el,
                          generate_subscripts(CAST(json_extract(h.b, '$.items[*]') AS JSON[]), 1) AS pos) e
  WHERE h.hstatus IS NULL)
SELECT h.seq,
       coalesce(h.hstatus, CASE WHEN min(l.pos) FILTER (WHERE l.bad) IS NOT NULL THEN 'invalid_line' END, 'ok')
         AS status,
       CAST(CASE WHEN h.hstatus IS NULL THEN min(l.pos) FILTER (WHERE l.bad) END AS INTEGER) AS line_pos
FROM h LEFT JOIN l ON l.seq = h.seq
GROUP BY h.seq, h.hstatus
"""

_WHOLE = "\\s*[+-]?[0-9]+\\s*"

STOCK_CHECK = f"""
WITH r AS (SELECT seq, {_OBJ} AS b FROM change_requests WHERE kind = 'sale_create'),
l AS (
  SELECT r.seq, CAST(e.pos - 1 AS INTEGER) AS pos, {_truthy_sql('e.el', '$.id')} AS has_id,
         CASE WHEN regexp_full_match(json_extract_string(e.el, '$.qty'), '{_WHOLE}')
              THEN TRY_CAST(trim(json_extract_string(e.el, '$.qty')) AS BIGINT) END AS qty,
         CASE WHEN regexp_full_match(json_extract_string(e.el, '$.id'), '{_WHOLE}')
              THEN TRY_CAST(trim(json_extract_string(e.el, '$.id')) AS BIGINT) END AS item_id
  FROM r, LATERAL (SELECT unnest(CAST(json_extract(r.b, '$.items[*]') AS JSON[])) AS el,
                          generate_subscripts(CAST(json_extract(r.b, '$.items[*]') AS JSON[]), 1) AS pos) e
  WHERE json_type(r.b, '$.items') = 'ARRAY'),
j AS (
  SELECT l.*, has_id AND coalesce(l.qty > 0, false) AS valid, CAST(coalesce(i.quantity, 0) AS BIGINT) AS stock,
         i.id IS NOT NULL AS known
  FROM l LEFT JOIN stock_items i ON i.id = l.item_id),
p AS (
  SELECT j.*, coalesce(sum(CASE WHEN valid AND known THEN qty END)
                         OVER (PARTITION BY seq, item_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                       0) AS prior
  FROM j)
SELECT seq, pos, item_id,
       CASE WHEN NOT valid THEN 'invalid_line' WHEN NOT known THEN 'unknown_item'
            WHEN qty > stock - prior THEN 'insufficient_stock' ELSE 'ok' END AS result,
       CASE WHEN valid AND known THEN stock - prior END AS available,
       qty AS requested
FROM p
"""


def _users_add_sql(kind: str, admin_only: bool) -> str:
    role_ok = ("json_type(b, '$.role') = 'VARCHAR' AND json_extract_string(b, '$.role') IN ('admin', 'cashier')"
               if admin_only else "true")
    caller_ok = "coalesce(actor_role = 'admin', false)" if admin_only else "true"
    return f"""
WITH r AS (SELECT seq, ts, actor_role, {_OBJ} AS b FROM change_requests WHERE kind = '{kind}'),
v AS (
  SELECT seq, ts, b, json_extract_string(b, '$.email') AS email FROM r
  WHERE {caller_ok} AND b IS NOT NULL
    AND {_truthy_sql('b', '$.email')} AND {_truthy_sql('b', '$.password')} AND {_truthy_sql('b', '$.role')}
    AND {role_ok}),
fresh AS (SELECT * FROM v WHERE email NOT IN (SELECT email FROM staff WHERE email IS NOT NULL)),
won AS (SELECT * FROM fresh QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1)
SELECT id, email, role, name, surname, created_at FROM staff
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM staff) + seq AS id, email, json_extract_string(b, '$.role') AS role,
       CASE WHEN {_truthy_sql('b', '$.name')} THEN json_extract_string(b, '$.name') END AS name,
       CASE WHEN {_truthy_sql('b', '$.surname')} THEN json_extract_string(b, '$.surname') END AS surname,
       ts AS created_at
FROM won
"""


USERS_INSERT = _users_add_sql("user_create", admin_only=True)
USERS_REGISTER = _users_add_sql("user_register", admin_only=False)

# Blank after JavaScript's trim: white space (vertical tab included) and Unicode spaces.
_JS_BLANK_RE2 = "^[\\s\\x{000b}\\x{00a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{feff}]*$"

LOCATIONS_INSERT = f"""
WITH r AS (SELECT seq, actor_role, {_OBJ} AS b FROM change_requests WHERE kind = 'location_create'),
v AS (SELECT seq, json_extract_string(b, '$.name') AS name FROM r
      WHERE coalesce(actor_role = 'admin', false) AND b IS NOT NULL AND json_type(b, '$.name') = 'VARCHAR'
        AND NOT regexp_matches(json_extract_string(b, '$.name'), '{_JS_BLANK_RE2}')),
won AS (SELECT * FROM v WHERE name NOT IN (SELECT name FROM shop_locations)
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq) = 1)
SELECT id, name FROM shop_locations
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shop_locations) + seq AS id, name FROM won
"""

OFFERS_DECIDE = f"""
WITH r AS (SELECT seq, ts, actor_role, {_OBJ} AS b FROM change_requests WHERE kind = 'offer_decide'),
v AS (SELECT seq, ts, json_extract_string(b, '$.status') AS status,
             CASE WHEN regexp_full_match(json_extract_string(b, '$.offer_id'), '{_WHOLE}')
                  THEN TRY_CAST(trim(json_extract_string(b, '$.offer_id')) AS BIGINT) END AS offer_id
      FROM r
      WHERE coalesce(actor_role = 'admin', false) AND b IS NOT NULL AND {_truthy_sql('b', '$.offer_id')}
        AND json_type(b, '$.status') = 'VARCHAR'
        AND json_extract_string(b, '$.status') IN ('approved', 'rejected')),
last AS (SELECT offer_id, arg_max(status, seq) AS status, arg_max(ts, seq) AS ts FROM v GROUP BY offer_id)
SELECT o.id, o.from_shop, o.items, o.requested_discount, o.payment_method, o.cashier_id,
       CASE WHEN l.offer_id IS NOT NULL THEN l.status ELSE o.status END AS status, o.created_at,
       CASE WHEN l.offer_id IS NOT NULL THEN l.ts ELSE o.updated_at END AS updated_at
FROM shop_offers o LEFT JOIN last l ON l.offer_id = o.id
"""

