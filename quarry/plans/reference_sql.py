"""Reference SQL (DuckDB dialect) stating what the jobs compute, for testing.

Each constant is one statement over the raw tables registered as views under
their own names. They restate the parsing and semantics independently of the
Spark plans, so a test can compare the two answers on small data.
"""

from __future__ import annotations

import re

# --- shared parsing fragments (CTE bodies) -----------------------------------------------

_INT = "'-?[0-9]{1,18}'"
_LIST = "'-?[0-9]{1,18}(,-?[0-9]{1,18})*'"


def _id_list(i: int) -> str:
    return (f"CASE WHEN p[{i}] = 'null' THEN NULL ELSE "
            f"list_transform(string_split(p[{i}], ','), lambda x: TRY_CAST(x AS BIGINT)) END")


ACTIONS = f"""
action_parts AS (SELECT line_id, file_name, line, string_split(rtrim(line, '_'), '_') AS p FROM action_log),
actions AS (
  SELECT line_id,
         TRY_CAST(p[1] AS DATE) AS action_date,
         TRY_CAST(p[2] AS BIGINT) AS user_id,
         p[3] AS session_id,
         TRY_CAST(p[4] AS BIGINT) AS page_id,
         try_strptime(p[5], '%Y-%m-%d %H:%M:%S') AS action_time,
         NULLIF(p[6], 'null') AS search_keyword,
         NULLIF(TRY_CAST(p[7] AS BIGINT), -1) AS click_category_id,
         NULLIF(TRY_CAST(p[8] AS BIGINT), -1) AS click_product_id,
         {_id_list(9)} AS order_category_ids,
         {_id_list(10)} AS order_product_ids,
         {_id_list(11)} AS pay_category_ids,
         {_id_list(12)} AS pay_product_ids,
         TRY_CAST(p[13] AS BIGINT) AS city_id
  FROM action_parts
  WHERE len(p) = 13
    AND regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(p[1], '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(p[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(p[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(p[2], {_INT}) AND regexp_full_match(p[4], {_INT})
    AND regexp_full_match(p[7], {_INT}) AND regexp_full_match(p[8], {_INT}) AND regexp_full_match(p[13], {_INT})
    AND (p[9] = 'null' OR regexp_full_match(p[9], {_LIST}))
    AND (p[10] = 'null' OR regexp_full_match(p[10], {_LIST}))
    AND (p[11] = 'null' OR regexp_full_match(p[11], {_LIST}))
    AND (p[12] = 'null' OR regexp_full_match(p[12], {_LIST}))
),
kinds AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay'
                 WHEN search_keyword IS NOT NULL THEN 'search' ELSE 'other' END AS kind
  FROM actions
)"""

# Space fields of access lines: trailing empty pieces dropped.
ACCESS = """
access_parts AS (
  SELECT line_id, line,
         CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log
),
requests AS (
  SELECT line_id, f[1] AS client_ip, f[7] AS url, f,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS request_time
  FROM access_parts WHERE len(f) >= 7
)"""

RULES = """
rules AS (
  SELECT TRY_CAST(string_split(line, '|')[3] AS BIGINT) AS lo,
         TRY_CAST(string_split(line, '|')[4] AS BIGINT) AS hi,
         string_split(line, '|')[7] AS province
  FROM ip_rules
),
numbered AS (
  SELECT line_id, client_ip, url,
         CASE WHEN regexp_full_match(client_ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
               AND list_bool_and(list_transform(string_split(client_ip, '.'), lambda x: TRY_CAST(x AS HUGEINT) <= 255))
              THEN list_reduce(list_transform(string_split(client_ip, '.'), lambda x: TRY_CAST(x AS BIGINT)),
                               lambda a, b: a * 256 + b) END AS ip_number
  FROM requests
),
labelled AS (
  SELECT n.line_id, n.ip_number, coalesce(r.province, 'unknown') AS province
  FROM numbered n LEFT JOIN rules r ON n.ip_number BETWEEN r.lo AND r.hi
)"""

ORDERS = f"""
order_parts AS (
  SELECT line_id, file_name, line, string_split(line, ',') AS p
  FROM order_lines WHERE line <> 'order_id,user_id,product_id,price,quantity'
),
valid_orders AS (
  SELECT line_id, file_name, p[1] AS order_id, p[2] AS user_id, p[3] AS product_id,
         CAST(p[4] AS DECIMAL(18,2)) AS price, CAST(p[5] AS INTEGER) AS quantity
  FROM order_parts
  WHERE len(p) = 5 AND p[1] <> '' AND p[2] <> '' AND p[3] <> ''
    AND regexp_full_match(p[4], '[0-9]{{1,16}}(\\.[0-9]{{1,2}})?')
    AND regexp_full_match(p[5], '-?[0-9]{{1,10}}') AND TRY_CAST(p[5] AS INTEGER) IS NOT NULL
),
current_products AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY updated_at DESC, name ASC NULLS LAST, category ASC NULLS LAST) AS rn
    FROM products) WHERE rn = 1
)"""

TRAFFIC = f"""
traffic_parts AS (
  SELECT line_id, line,
         CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM traffic_log
),
traffic AS (
  SELECT line_id, line, f[2] AS phone, CAST(f[-3] AS BIGINT) AS up, CAST(f[-2] AS BIGINT) AS down,
         CAST(f[-1] AS INTEGER) AS status
  FROM traffic_parts
  WHERE len(f) >= 6 AND regexp_full_match(f[-3], '[0-9]{{1,18}}') AND regexp_full_match(f[-2], '[0-9]{{1,18}}')
    AND regexp_full_match(f[-1], '-?[0-9]{{1,10}}') AND TRY_CAST(f[-1] AS INTEGER) IS NOT NULL
),
totals AS (
  SELECT phone, CAST(sum(up) AS BIGINT) AS up_total, CAST(sum(down) AS BIGINT) AS down_total,
         CAST(sum(up) + sum(down) AS BIGINT) AS total
  FROM traffic GROUP BY phone
),
bucketed AS (
  SELECT *, CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1
                 WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3 ELSE 4 END AS bucket
  FROM totals
)"""

TOKENS = """
tokens AS (
  SELECT line_id, file_name,
         unnest(CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines
)"""

CELLS = """
puts AS (
  SELECT row_key, family, qualifier, version, max(value) AS value
  FROM cell_log WHERE op = 'put' GROUP BY ALL
),
row_deletes AS (SELECT row_key, max(version) AS v FROM cell_log WHERE op = 'delete_row' GROUP BY row_key),
cell_deletes AS (SELECT DISTINCT row_key, family, qualifier, version FROM cell_log WHERE op = 'delete_cell'),
removed AS (
  SELECT DISTINCT d.row_key, d.family, d.qualifier,
         (SELECT max(p.version) FROM puts p WHERE p.row_key = d.row_key AND p.family IS NOT DISTINCT FROM d.family
            AND p.qualifier IS NOT DISTINCT FROM d.qualifier AND p.version <= d.version) AS version
  FROM cell_deletes d
),
alive AS (
  SELECT p.* FROM puts p LEFT JOIN row_deletes r USING (row_key)
  WHERE (r.v IS NULL OR p.version > r.v)
    AND NOT EXISTS (SELECT 1 FROM removed x WHERE x.row_key = p.row_key AND x.family IS NOT DISTINCT FROM p.family
                      AND x.qualifier IS NOT DISTINCT FROM p.qualifier AND x.version = p.version)
),
latest AS (
  SELECT row_key, family, qualifier, version, value FROM alive
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
)"""

TOPIC_ORDERS = """
topic_orders AS (
  SELECT *, string_split(msg_value, ' ') AS f
  FROM (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM topic_records WHERE topic = 'orders')
),
valid_topic_orders AS (
  SELECT topic, part_no, log_offset, ts, f[2] AS ip, f[3] AS category, f[4] AS product_id,
         CAST(f[5] AS DECIMAL(18,2)) AS price
  FROM topic_orders
  WHERE len(f) = 5 AND regexp_full_match(f[5], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
)"""

TOPIC_WORDS = """
topic_words AS (
  SELECT DISTINCT ON (topic, part_no, log_offset) * FROM topic_records WHERE topic = 'words'
),
word_tokens AS (
  SELECT ts, unnest(CASE WHEN rtrim(msg_value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(msg_value, ' '), ' ') END) AS word
  FROM topic_words
)"""


def with_(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


# --- clickstream ---------------------------------------------------------------------------

HOT_CATEGORIES_SQL = with_(ACTIONS, """
exploded AS (
  SELECT kind, unnest(CASE kind WHEN 'click' THEN [click_category_id] WHEN 'order' THEN order_category_ids
                               WHEN 'pay' THEN pay_category_ids ELSE []::BIGINT[] END) AS category_id
  FROM kinds
),
counts AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM exploded WHERE category_id IS NOT NULL GROUP BY category_id
)""") + """
SELECT category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 10"""

HOT_CATEGORY_SESSIONS_SQL = with_(ACTIONS, """
exploded AS (
  SELECT kind, unnest(CASE kind WHEN 'click' THEN [click_category_id] WHEN 'order' THEN order_category_ids
                               WHEN 'pay' THEN pay_category_ids ELSE []::BIGINT[] END) AS category_id
  FROM kinds
),
counts AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM exploded WHERE category_id IS NOT NULL GROUP BY category_id
),
top AS (
  SELECT category_id FROM counts
  QUALIFY row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) <= 10
)""") + """
SELECT category_id, session_id, clicks,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS INTEGER) AS rank
FROM (SELECT a.click_category_id AS category_id, a.session_id, count(*) AS clicks
      FROM actions a JOIN top t ON a.click_category_id = t.category_id GROUP BY ALL)
QUALIFY rank <= 10"""

PAGE_TRANSITIONS_SQL = with_(ACTIONS, """
moves AS (
  SELECT page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, line_id) AS to_page
  FROM actions
)""") + "SELECT from_page, to_page, count(*) AS moves FROM moves WHERE to_page IS NOT NULL GROUP BY ALL"

PAGE_CONVERSION_SQL = with_(ACTIONS, """
moves AS (
  SELECT page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, line_id) AS to_page
  FROM actions
),
step_moves AS (SELECT from_page, to_page, count(*) AS moves FROM moves
               WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1 GROUP BY ALL),
visits AS (SELECT page_id AS from_page, count(*) AS visits FROM actions GROUP BY ALL)""") + """
SELECT m.from_page, m.to_page, m.moves, v.visits, m.moves / v.visits AS rate
FROM step_moves m JOIN visits v USING (from_page)"""

DAILY_ACTION_COUNTS_SQL = with_(ACTIONS) + "SELECT action_date, kind, count(*) AS actions FROM kinds GROUP BY ALL"

SLICE_ACTIONS_SQL = with_(ACTIONS) + """
SELECT line_id, CAST(((row_number() OVER (ORDER BY line_id)) * 3 - 1) // (count(*) OVER ()) AS INTEGER) AS slice
FROM actions"""

ORDER_LIST_FEATURES_SQL = with_(ACTIONS) + """
SELECT line_id, CAST(len(ids) AS INTEGER) AS n_ids, CAST(len(list_distinct(ids)) AS INTEGER) AS n_distinct,
       ids[1] AS first_id, ids[-1] AS last_id, CAST(list_sum(ids) AS BIGINT) AS id_sum,
       list_reverse_sort(ids) AS ids_desc
FROM (SELECT line_id, coalesce(order_category_ids, pay_category_ids) AS ids FROM actions
      WHERE order_category_ids IS NOT NULL OR pay_category_ids IS NOT NULL)"""

ACTION_PRODUCT_IDS_SQL = with_(ACTIONS) + """
SELECT line_id, kind, CAST(pos AS INTEGER) AS position, product_id FROM (
  SELECT line_id, 'click' AS kind, 1 AS pos, click_product_id AS product_id FROM actions WHERE click_product_id IS NOT NULL
  UNION ALL
  SELECT line_id, 'order', generate_subscripts(order_product_ids, 1), unnest(order_product_ids) FROM actions
  UNION ALL
  SELECT line_id, 'pay', generate_subscripts(pay_product_ids, 1), unnest(pay_product_ids) FROM actions
)"""

PARSE_ACTIONS_SQL = with_(ACTIONS) + "SELECT * FROM actions"

# --- access log ----------------------------------------------------------------------------

PARSE_ACCESS_LOG_SQL = with_(ACCESS) + """
SELECT line_id, client_ip, request_time, f[6] AS method, url,
       CASE WHEN len(f) >= 10 AND regexp_full_match(f[9], '-?[0-9]{1,10}') THEN TRY_CAST(f[9] AS INTEGER) END AS status,
       CASE WHEN len(f) >= 10 AND regexp_full_match(f[10], '-?[0-9]{1,18}') THEN TRY_CAST(f[10] AS BIGINT) END AS bytes,
       len(f) >= 12 AS full_line
FROM requests WHERE request_time IS NOT NULL"""

CLEAN_WEB_LOG_SQL = with_(ACCESS) + "SELECT line_id, line FROM access_parts WHERE len(f) >= 12"

PAGE_COUNTS_SQL = with_(ACCESS) + """
SELECT url, count(*) AS hits, CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank
FROM requests GROUP BY url"""

TOP_PAGES_SQL = PAGE_COUNTS_SQL + " QUALIFY rank <= 5"

HITS_PER_HOUR_SQL = with_(ACCESS) + """
SELECT CAST(hour(request_time) AS INTEGER) AS hour, count(*) AS hits
FROM requests WHERE request_time IS NOT NULL GROUP BY ALL"""

HITS_ON_DATE_SQL = with_(ACCESS) + """
SELECT line_id, request_time FROM requests WHERE CAST(request_time AS DATE) = DATE '2026-03-17'"""

DISTINCT_ACCESS_LINES_SQL = """
SELECT line, min(line_id) AS first_line_id, count(*) AS copies FROM access_log GROUP BY line"""

WRITE_ROUTED_LOG_SQL = """
SELECT line_id, CASE WHEN contains(line, 'shop.example') THEN 'marked' ELSE 'other' END AS route, line
FROM access_log"""

IP_NUMBERS_SQL = """
WITH ips AS (SELECT line_id, split_part(line, ' ', 1) AS client_ip FROM access_log)
SELECT line_id, client_ip,
       CASE WHEN regexp_full_match(client_ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
             AND list_bool_and(list_transform(string_split(client_ip, '.'), lambda x: TRY_CAST(x AS HUGEINT) <= 255))
            THEN list_reduce(list_transform(string_split(client_ip, '.'), lambda x: TRY_CAST(x AS BIGINT)),
                             lambda a, b: a * 256 + b) END AS ip_number
FROM ips"""

IP_REGION_LOOKUP_SQL = with_(ACCESS, RULES) + "SELECT line_id, ip_number, province FROM labelled"

IP_REGION_SQL_FUNCTION_SQL = with_(ACCESS, RULES) + "SELECT line_id, province FROM labelled"

IP_RANGE_MATCHES_SQL = with_(ACCESS, RULES) + """
SELECT n.line_id, n.ip_number, r.lo, r.hi, r.province
FROM numbered n JOIN rules r ON n.ip_number BETWEEN r.lo AND r.hi"""

HITS_BY_REGION_SQL = with_(ACCESS, RULES) + """
SELECT province, count(*) AS hits, CAST(row_number() OVER (ORDER BY count(*) DESC, province) AS INTEGER) AS rank
FROM labelled GROUP BY province"""

_COURSES = """
courses AS (
  SELECT split_part(host, '.', 1) AS subject, regexp_extract(url, '[^/]*$') AS item FROM (
    SELECT url, split_part(substr(url, 8), '/', 1) AS host FROM requests WHERE starts_with(url, 'http://'))
  WHERE ends_with(host, '.learn.example')
)"""

TOP_ITEMS_SQL = with_(ACCESS, _COURSES) + """
SELECT item, count(*) AS hits, CAST(row_number() OVER (ORDER BY count(*) DESC, item) AS INTEGER) AS rank
FROM courses GROUP BY item QUALIFY rank <= 3"""

TOP_ITEMS_BY_SUBJECT_SQL = with_(ACCESS, _COURSES) + """
SELECT subject, item, count(*) AS hits,
       CAST(row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, item) AS INTEGER) AS rank
FROM courses GROUP BY subject, item QUALIFY rank <= 3"""

ACCESS_LOG_ETL_SQL = with_(ACCESS, RULES) + """
SELECT r.line_id, CAST(r.request_time AS DATE) AS request_date, r.request_time, r.client_ip, r.url,
       CASE WHEN len(r.f) >= 10 AND regexp_full_match(r.f[9], '-?[0-9]{1,10}') THEN TRY_CAST(r.f[9] AS INTEGER) END AS status,
       l.province
FROM requests r JOIN labelled l USING (line_id) WHERE r.request_time IS NOT NULL"""

# --- ads -------------------------------------------------------------------------------------

_ADS = """
ad_parts AS (SELECT line_id, string_split(rtrim(line, ' '), ' ') AS p FROM ad_log),
ads AS (
  SELECT line_id, CAST(p[1] AS BIGINT) AS time_ms, CAST(p[2] AS BIGINT) AS province, CAST(p[4] AS BIGINT) AS user_id,
         CAST(p[5] AS BIGINT) AS ad
  FROM ad_parts
  WHERE len(p) = 5 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '-?[0-9]{1,18}')))
)"""

CLICKS_PER_AD_SQL = with_(_ADS) + "SELECT ad, count(*) AS clicks FROM ads GROUP BY ad"

TOP_ADS_BY_PROVINCE_SQL = with_(_ADS) + """
SELECT province, ad, count(*) AS clicks,
       CAST(row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, ad) AS INTEGER) AS rank
FROM ads GROUP BY province, ad QUALIFY rank <= 3"""

BILLABLE_AD_CLICKS_SQL = with_(_ADS, """
billed AS (
  SELECT user_id, ad, min(time_ms) AS at FROM ads GROUP BY ALL
  UNION ALL
  SELECT b.user_id, b.ad, min(a.time_ms) FROM billed b
  JOIN ads a ON a.user_id = b.user_id AND a.ad = b.ad AND a.time_ms >= b.at + 86400000 GROUP BY ALL)""").replace(
    "WITH", "WITH RECURSIVE", 1) + """
SELECT min(line_id) AS line_id, b.user_id AS "user", b.ad, b.at AS clicked_ms
FROM billed b JOIN ads a ON a.user_id = b.user_id AND a.ad = b.ad AND a.time_ms = b.at GROUP BY ALL"""

ZIP_HOURLY_HITS_SQL = with_(_ADS, ACCESS, """
ad_hours AS (SELECT CAST(hour(make_timestamp(time_ms * 1000)) AS INTEGER) AS ad_hour, count(*) AS ad_clicks
             FROM ads GROUP BY ALL),
web_hours AS (SELECT CAST(hour(request_time) AS INTEGER) AS web_hour, count(*) AS web_hits
              FROM requests WHERE request_time IS NOT NULL GROUP BY ALL),
a AS (SELECT *, row_number() OVER (ORDER BY ad_hour) AS i, count(*) OVER () AS n FROM ad_hours),
w AS (SELECT *, row_number() OVER (ORDER BY web_hour) AS i, count(*) OVER () AS n FROM web_hours)""") + """
SELECT CAST(a.i AS INTEGER) AS position, ad_hour, ad_clicks, web_hour, web_hits
FROM a JOIN w ON a.i = w.i WHERE a.n = w.n"""

# --- traffic -------------------------------------------------------------------------------

PARSE_TRAFFIC_SQL = with_(TRAFFIC) + "SELECT line_id, phone, up, down, status FROM traffic"

VALIDATE_PHONES_SQL = with_(TRAFFIC) + """
SELECT line_id, phone,
       coalesce(regexp_full_match(phone, '(13[0-9]|14[57]|15[0-9]|18[0-35-9])[0-9]{8}'), false) AS phone_ok
FROM traffic"""

FLOW_TOTALS_SQL = with_(TRAFFIC) + "SELECT * FROM totals"

FLOW_RANKING_SQL = with_(TRAFFIC) + """
SELECT *, CAST(row_number() OVER (ORDER BY total DESC, up_total, phone) AS INTEGER) AS rank FROM totals"""

FLOW_TOTALS_BY_PREFIX_SQL = with_(TRAFFIC) + "SELECT * FROM bucketed"

FLOW_RANKING_BY_PREFIX_SQL = with_(TRAFFIC) + """
SELECT *, CAST(row_number() OVER (PARTITION BY bucket ORDER BY total DESC, up_total, phone) AS INTEGER) AS rank
FROM bucketed"""

RUNNING_BYTES_SQL = with_(TRAFFIC) + """
SELECT line_id, phone, up + down AS bytes,
       CAST(sum(up + down) OVER (PARTITION BY phone ORDER BY line_id) AS BIGINT) AS running_total
FROM traffic"""

FLOW_TOTALS_DEFLATE_SQL = with_(TRAFFIC) + """
SELECT concat_ws(chr(9), phone, up_total, down_total, total) AS value FROM totals"""

PUBLISH_FLOW_TOTALS_SQL = with_(TRAFFIC) + """
SELECT phone AS msg_key,
       '{"up":' || up_total || ',"down":' || down_total || ',"total":' || total || '}' AS msg_value
FROM totals"""

TRAFFIC_ETL_SQL = with_(TRAFFIC) + """
SELECT phone, CAST(sum(up) AS BIGINT) AS up_total, CAST(sum(down) AS BIGINT) AS down_total,
       CAST(sum(up + down) AS BIGINT) AS total,
       CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1
            WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3 ELSE 4 END AS bucket
FROM traffic WHERE regexp_full_match(phone, '(13[0-9]|14[57]|15[0-9]|18[0-35-9])[0-9]{8}')
GROUP BY phone"""

SUM_OF_SLICE_MAXIMA_SQL = with_(TRAFFIC) + """
SELECT phone, CAST(sum(m) AS BIGINT) AS value FROM (
  SELECT phone, slice, greatest(0, max(up)) AS m FROM (
    SELECT phone, up, ((row_number() OVER (ORDER BY line_id)) * 2 - 1) // (count(*) OVER ()) AS slice FROM traffic)
  GROUP BY phone, slice)
GROUP BY phone"""

SLICE_SUMMARY_SQL = with_(TRAFFIC) + """
SELECT CAST(slice AS INTEGER) AS slice, list(up ORDER BY line_id) AS ups, max(up) AS max_up, count(*) AS lines
FROM (SELECT line_id, up, ((row_number() OVER (ORDER BY line_id)) * 4 - 1) // (count(*) OVER ()) AS slice FROM traffic)
GROUP BY slice"""

# --- text ------------------------------------------------------------------------------------

WORD_COUNT_SQL = with_(TOKENS) + "SELECT word, count(*) AS occurrences FROM tokens GROUP BY word"

TERM_DOC_COUNTS_SQL = with_(TOKENS) + "SELECT word, file_name, count(*) AS occurrences FROM tokens GROUP BY ALL"

INVERTED_INDEX_SQL = with_(TOKENS) + """
SELECT word, list({'file_name': file_name, 'occurrences': occurrences} ORDER BY file_name) AS postings
FROM (SELECT word, file_name, count(*) AS occurrences FROM tokens GROUP BY ALL) GROUP BY word"""

FILE_KEYWORDS_SQL = with_(TOKENS, """
counts AS (SELECT file_name, word, count(*) AS occurrences FROM tokens WHERE word <> '' GROUP BY ALL),
scored AS (SELECT *, round(occurrences * ln((SELECT count(DISTINCT file_name) FROM text_lines)
                                            / count(*) OVER (PARTITION BY word)), 6) AS score FROM counts)""") + """
SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank
FROM scored WHERE score > 0 QUALIFY rank <= 10"""

CHAR_FREQUENCY_SQL = """
SELECT ch, count(*) AS occurrences FROM (SELECT unnest(string_split(line, '')) AS ch FROM text_lines WHERE line <> '')
GROUP BY ch"""

SEARCH_LINES_SQL = "SELECT * FROM text_lines WHERE contains(line, 'c++')"

COMPACT_SMALL_FILES_SQL = "SELECT * FROM text_lines"

_EDGES = """
edges AS (
  SELECT DISTINCT owner, friend FROM (
    SELECT split_part(line, ':', 1) AS owner,
           unnest(list_transform(string_split(substr(line, instr(line, ':') + 1), ','), lambda x: trim(x, ' '))) AS friend
    FROM friend_lists WHERE instr(line, ':') > 0)
  WHERE friend <> ''
)"""

COMMON_FRIENDS_SQL = with_(_EDGES) + """
SELECT a.owner AS user_a, b.owner AS user_b, a.friend
FROM edges a JOIN edges b ON a.friend = b.friend AND a.owner < b.owner"""

FRIEND_COMPONENTS_SQL = with_(_EDGES, """
und AS (SELECT owner AS a, friend AS b FROM edges WHERE owner <> friend
        UNION SELECT friend, owner FROM edges WHERE owner <> friend),
nodes AS (SELECT split_part(line, ':', 1) AS node FROM friend_lists WHERE instr(line, ':') > 0
          UNION SELECT friend FROM edges),
reach AS (
  WITH RECURSIVE r(node, other) AS (
    SELECT node, node FROM nodes
    UNION SELECT r.node, u.b FROM r JOIN und u ON r.other = u.a
  ) SELECT * FROM r
)""") + "SELECT node AS user, min(other) AS component FROM reach GROUP BY node"

# --- orders ----------------------------------------------------------------------------------

_ORDER_COLUMNS = "line_id, order_id, user_id, product_id, price, quantity"

PARSE_ORDER_LINES_SQL = with_(ORDERS) + f"SELECT {_ORDER_COLUMNS} FROM valid_orders"

ENRICH_ORDER_LINES_SQL = with_(ORDERS) + """
SELECT o.line_id, o.order_id, o.product_id, o.quantity, p.name, p.category
FROM valid_orders o LEFT JOIN current_products p USING (product_id)"""

TOP_ORDER_LINES_SQL = with_(ORDERS) + """
SELECT order_id, line_id, product_id, name, amount,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, name ASC NULLS LAST, line_id) AS INTEGER) AS rank
FROM (SELECT o.*, p.name, CAST(o.price * o.quantity AS DECIMAL(18,2)) AS amount
      FROM valid_orders o LEFT JOIN current_products p USING (product_id))
QUALIFY rank <= 3"""

MEAN_QUANTITY_PER_PRODUCT_SQL = with_(ORDERS) + """
SELECT product_id, count(*) AS lines, CAST(trunc(sum(quantity) / count(*)) AS BIGINT) AS mean_quantity
FROM valid_orders GROUP BY product_id"""

ORPHAN_ORDER_LINES_SQL = with_(ORDERS) + f"""
SELECT {_ORDER_COLUMNS} FROM valid_orders o
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)"""

ORDER_LINES_OF_TOP_PRODUCTS_SQL = with_(ORDERS) + f"""
SELECT {_ORDER_COLUMNS} FROM valid_orders WHERE product_id IN (
  SELECT product_id FROM valid_orders GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 10)"""

ORDER_PRODUCT_COGROUP_SQL = with_(ORDERS) + """
SELECT k.product_id,
       coalesce((SELECT list(quantity ORDER BY quantity) FROM valid_orders o WHERE o.product_id = k.product_id),
                []::INTEGER[]) AS quantities,
       coalesce((SELECT list(name ORDER BY name) FROM products p WHERE p.product_id = k.product_id
                 AND p.name IS NOT NULL), []::VARCHAR[]) AS names
FROM (SELECT product_id FROM valid_orders UNION SELECT product_id FROM products WHERE product_id IS NOT NULL) k"""

PRODUCTS_IN_BOTH_HALVES_SQL = with_(ORDERS) + """
SELECT product_id FROM (
  SELECT product_id, TRY_CAST(strptime(regexp_extract(file_name, 'orders/([0-9]{8})', 1), '%Y%m%d') AS DATE) AS d
  FROM valid_orders WHERE regexp_matches(file_name, 'orders/[0-9]{8}'))
GROUP BY product_id HAVING count(*) FILTER (WHERE d BETWEEN DATE '2026-03-01' AND DATE '2026-03-15') > 0
  AND count(*) FILTER (WHERE d >= DATE '2026-03-16') > 0"""

PRODUCT_MENTIONS_UNION_SQL = with_(ORDERS, TOPIC_ORDERS) + """
SELECT 'file' AS source, product_id FROM valid_orders
UNION ALL SELECT 'stream', f[4] FROM topic_orders WHERE len(f) = 5"""

ORDER_INGEST_METRICS_SQL = with_(ORDERS) + """
SELECT count(*) AS lines,
       count(*) FILTER (WHERE line = 'order_id,user_id,product_id,price,quantity') AS header_lines,
       (SELECT count(*) FROM valid_orders) AS valid_lines,
       count(*) - count(*) FILTER (WHERE line = 'order_id,user_id,product_id,price,quantity')
         - (SELECT count(*) FROM valid_orders) AS invalid_lines,
       (SELECT coalesce(CAST(sum(quantity) AS BIGINT), 0) FROM valid_orders) AS total_quantity
FROM order_lines"""

CATEGORY_REVENUE_WHERE_JOIN_SQL = with_(ORDERS) + """
SELECT count(*) AS lines, CAST(sum(o.price * o.quantity) AS DECIMAL(38,2)) AS revenue
FROM valid_orders o, current_products p WHERE o.product_id = p.product_id AND p.category = 'phones'"""

ROUND_TRIP_ORDERS_SQL = with_(ORDERS) + f"SELECT {_ORDER_COLUMNS} FROM valid_orders"

SAVE_MODES_SQL = with_(ORDERS) + f"SELECT {_ORDER_COLUMNS} FROM valid_orders UNION ALL SELECT {_ORDER_COLUMNS} FROM valid_orders"

EXPORT_ORDERS_TABLE_SQL = with_(ORDERS) + "SELECT concat_ws(chr(9), order_id, product_id, quantity) AS value FROM valid_orders"

PRODUCTS_SQL = "SELECT * FROM products"

SEQUENCE_FILE_ROUND_TRIP_SQL = "SELECT product_id, name FROM products WHERE name IS NOT NULL"

ROWS_TO_CELLS_SQL = """
SELECT DISTINCT product_id AS row_key, 'info' AS family, q AS qualifier, epoch_us(updated_at) // 1000 AS version, v AS value
FROM (SELECT product_id, updated_at, unnest(['name', 'category', 'list_price']) AS q,
             unnest([name, category, CAST(list_price AS VARCHAR)]) AS v FROM products)
WHERE v IS NOT NULL"""

# --- messages --------------------------------------------------------------------------------

_MESSAGES = "msgs AS (SELECT DISTINCT ON (msg_id) * FROM mq_messages)"

ROUTE_FANOUT_SQL = with_(_MESSAGES) + """
SELECT msg_id, unnest(['q1', 'q2']) AS queue FROM msgs WHERE exchange = 'fanout_logs'"""

ROUTE_DIRECT_SQL = with_(_MESSAGES) + """
SELECT msg_id, CASE routing_key WHEN 'error' THEN 'disk' ELSE 'console' END AS queue, routing_key
FROM msgs WHERE exchange = 'direct_logs' AND routing_key IN ('error', 'info', 'warning')"""

ROUTE_TOPIC_SQL = with_(_MESSAGES, """
routed AS (
  SELECT msg_id, routing_key, string_split(routing_key, '.') AS w FROM msgs WHERE exchange = 'topic_logs'
)""") + """
SELECT msg_id, 'Q1' AS queue, routing_key FROM routed WHERE len(w) = 3 AND w[2] = 'orange'
UNION ALL
SELECT msg_id, 'Q2', routing_key FROM routed WHERE (len(w) = 3 AND w[3] = 'rabbit') OR w[1] = 'lazy'"""

SPLIT_DEAD_LETTERS_SQL = with_(_MESSAGES) + """
SELECT msg_id, CASE WHEN ts > TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN 'pending'
                    WHEN ttl_ms IS NOT NULL AND ts + to_milliseconds(ttl_ms) < TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN 'expired'
                    WHEN body = 'REJECT' THEN 'rejected' ELSE 'kept' END AS outcome
FROM msgs"""

SPLIT_OVERFLOW_SQL = with_(_MESSAGES) + """
SELECT msg_id, exchange, routing_key,
       CASE WHEN row_number() OVER (PARTITION BY exchange, routing_key ORDER BY ts DESC, msg_id DESC) <= 6
            THEN 'kept' ELSE 'overflow' END AS outcome
FROM msgs"""

# --- cells -----------------------------------------------------------------------------------

LATEST_CELLS_SQL = with_(CELLS) + "SELECT * FROM latest"

GET_CELLS_SQL = with_(CELLS) + "SELECT * FROM latest WHERE row_key IN ('42', '12', '1203')"

SCAN_CELLS_SQL = with_(CELLS) + """
SELECT * FROM latest WHERE family = 'info' AND row_key >= '10' AND row_key < '11'"""

CELLS_TO_ROWS_SQL = with_(CELLS) + """
SELECT row_key,
       coalesce(max(value) FILTER (WHERE qualifier = 'name'), '') AS name,
       coalesce(max(value) FILTER (WHERE qualifier = 'age'), '') AS age,
       coalesce(max(value) FILTER (WHERE qualifier = 'city'), '') AS city,
       coalesce(max(value) FILTER (WHERE qualifier = 'os'), '') AS os
FROM latest WHERE family = 'info' GROUP BY row_key"""

CELL_VERSIONS_SQL = with_(CELLS) + """
SELECT row_key, family, qualifier, version, value FROM alive
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC)
        <= CASE family WHEN 'info' THEN 2 ELSE 1 END"""

_EARLIER_LOG = "earlier_log AS (SELECT * FROM cell_log WHERE version < 1773619200000)"
_EARLIER_CELLS = re.sub(r"\b(puts|row_deletes|cell_deletes|removed|alive|latest)\b", r"earlier_\1", CELLS).replace("cell_log", "earlier_log")

CELL_CHANGES_SQL = with_(CELLS, _EARLIER_LOG, _EARLIER_CELLS) + """
SELECT coalesce(a.row_key, b.row_key) AS row_key, coalesce(a.family, b.family) AS family, coalesce(a.qualifier, b.qualifier) AS qualifier,
       CASE WHEN b.version IS NULL THEN 'added' WHEN a.version IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.value AS old_value, a.value AS new_value
FROM latest a FULL JOIN earlier_latest b ON a.row_key = b.row_key AND a.family IS NOT DISTINCT FROM b.family
  AND a.qualifier IS NOT DISTINCT FROM b.qualifier
WHERE a.version IS NULL OR b.version IS NULL OR a.value IS DISTINCT FROM b.value"""

# --- message log -----------------------------------------------------------------------------

_DISTINCT_RECORDS = "records AS (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM topic_records)"

READ_TOPIC_RECORDS_SQL = with_(_DISTINCT_RECORDS) + "SELECT * FROM records"

STREAM_TRANSFORM_SQL = with_(_DISTINCT_RECORDS) + """
SELECT part_no, log_offset, msg_value || msg_value AS value_twice FROM records WHERE topic = 'words'"""

STREAM_RELAY_SQL = with_(_DISTINCT_RECORDS) + "SELECT msg_value FROM records WHERE topic = 'orders'"

STREAM_RUNNING_WORD_COUNTS_SQL = with_(TOPIC_WORDS) + "SELECT word, count(*) AS occurrences FROM word_tokens GROUP BY word"

STREAM_WINDOW_COUNTS_SQL = with_(TOPIC_WORDS) + """
SELECT window_start, window_start + INTERVAL 9 HOUR AS window_end, word, count(*) AS occurrences FROM (
  SELECT word, unnest([time_bucket(INTERVAL 6 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                       time_bucket(INTERVAL 6 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') - INTERVAL 6 HOUR]) AS window_start,
         ts
  FROM word_tokens)
WHERE ts < window_start + INTERVAL 9 HOUR GROUP BY ALL"""

STREAM_WINDOW_SUM_SQL = with_(TOPIC_ORDERS) + """
SELECT window_start, window_start + INTERVAL 9 HOUR AS window_end, count(*) AS orders,
       CAST(sum(price) AS DECIMAL(38,2)) AS income FROM (
  SELECT price, ts, unnest([b, b - INTERVAL 3 HOUR, b - INTERVAL 6 HOUR]) AS window_start FROM (
    SELECT price, ts, time_bucket(INTERVAL 3 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS b
    FROM valid_topic_orders))
WHERE ts < window_start + INTERVAL 9 HOUR GROUP BY ALL"""

STREAM_TOTAL_INCOME_SQL = with_(TOPIC_ORDERS) + """
SELECT count(*) AS orders, CAST(sum(price) AS DECIMAL(38,2)) AS income FROM valid_topic_orders"""

STREAM_INCOME_BY_CATEGORY_SQL = with_(TOPIC_ORDERS) + """
SELECT category, count(*) AS orders, CAST(sum(price) AS DECIMAL(38,2)) AS income FROM valid_topic_orders GROUP BY category"""

STREAM_INCOME_BY_REGION_SQL = with_(TOPIC_ORDERS, """
rules AS (
  SELECT TRY_CAST(string_split(line, '|')[3] AS BIGINT) AS lo, TRY_CAST(string_split(line, '|')[4] AS BIGINT) AS hi,
         string_split(line, '|')[7] AS province FROM ip_rules
),
numbered AS (
  SELECT price, CASE WHEN regexp_full_match(ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
             AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS HUGEINT) <= 255))
            THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
            END AS ip_number
  FROM valid_topic_orders
)""") + """
SELECT coalesce(r.province, 'unknown') AS province, count(*) AS orders, CAST(sum(price) AS DECIMAL(38,2)) AS income
FROM numbered n LEFT JOIN rules r ON n.ip_number BETWEEN r.lo AND r.hi GROUP BY ALL"""

GEOMETRIC_MEAN_PRICE_SQL = with_(TOPIC_ORDERS) + """
SELECT category, count(*) AS orders,
       CASE WHEN count(*) FILTER (WHERE price < 0) > 0 THEN NULL
            WHEN count(*) FILTER (WHERE price = 0) > 0 THEN 0.0
            ELSE exp(avg(ln(CAST(price AS DOUBLE)))) END AS geo_mean
FROM valid_topic_orders GROUP BY category"""

_DEVICES = """
devices AS (
  SELECT part_no, log_offset, msg_key, ts,
         coalesce(json_extract_string(msg_value, '$.action'), json_extract_string(msg_value, '$.active')) AS action,
         json_extract_string(msg_value, '$.name') AS name, json_extract_string(msg_value, '$.version') AS version,
         json_extract_string(msg_value, '$.os') AS os, json_extract_string(msg_value, '$.Core') AS core,
         json_extract_string(msg_value, '$.mail') AS mail
  FROM (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM topic_records WHERE topic = 'devices')
  WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
)"""

STREAM_DEVICES_TO_TABLE_SQL = with_(_DEVICES) + """
SELECT part_no, log_offset, action, name, version, os, core, mail FROM devices"""

DEVICE_STATE_SQL = with_(_DEVICES) + """
SELECT msg_key AS device, count(*) AS records, arg_max(action, (ts, part_no, log_offset)) AS last_action
FROM devices WHERE msg_key IS NOT NULL GROUP BY msg_key"""

DEVICE_INDEX_FILTERED_READ_SQL = with_(_DEVICES) + """
SELECT part_no || '-' || log_offset AS doc_id, action, name, os FROM devices WHERE os = 'android'"""

STREAM_DEVICES_TO_CELLS_SQL = with_(_DEVICES) + """
SELECT part_no || '-' || log_offset AS row_key, 'info' AS family, q AS qualifier, epoch_us(ts) // 1000 AS version, v AS value
FROM (SELECT part_no, log_offset, ts, unnest(['action', 'name', 'version', 'os', 'core', 'mail']) AS q,
             unnest([action, name, version, os, core, mail]) AS v FROM devices)
WHERE v IS NOT NULL"""

_VERTICES = """
vertices AS (
  SELECT part_no, log_offset, p[1] AS label, CAST(p[2] AS INTEGER) AS property1, p[3] AS property2
  FROM (SELECT *, string_split(msg_value, ',') AS p
        FROM (SELECT DISTINCT ON (topic, part_no, log_offset) * FROM topic_records WHERE topic = 'vertices'))
  WHERE len(p) = 3 AND regexp_full_match(p[2], '-?[0-9]{1,10}') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
)"""

STREAM_VERTICES_SQL = with_(_VERTICES) + "SELECT * FROM vertices"

LOAD_VERTICES_SQL = with_(_VERTICES) + "SELECT label, count(*) AS vertices FROM vertices GROUP BY label"


# --- queries of this library's own ------------------------------------------------------------

STATUS_COUNTS_SQL = with_(ACCESS) + """
SELECT TRY_CAST(f[9] AS INTEGER) AS status, count(*) AS hits FROM requests
WHERE request_time IS NOT NULL AND len(f) >= 10 AND regexp_full_match(f[9], '-?[0-9]{1,10}')
  AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
GROUP BY ALL"""

DAILY_UNIQUE_USERS_SQL = with_(ACTIONS) + """
SELECT action_date, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM actions GROUP BY action_date"""

TOP_SEARCH_KEYWORDS_SQL = with_(ACTIONS) + """
SELECT search_keyword AS keyword, count(*) AS searches,
       CAST(row_number() OVER (ORDER BY count(*) DESC, search_keyword) AS INTEGER) AS rank
FROM actions WHERE search_keyword IS NOT NULL GROUP BY search_keyword QUALIFY rank <= 10"""

# --- journeys ----------------------------------------------------------------------------------

WEB_VISITS_SQL = with_(ACCESS, """
flagged AS (
  SELECT *, CASE WHEN request_time - lag(request_time) OVER c <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM requests WHERE request_time IS NOT NULL WINDOW c AS (PARTITION BY client_ip ORDER BY request_time, line_id)),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY client_ip ORDER BY request_time, line_id) AS BIGINT) AS visit_no
  FROM flagged)""") + """
SELECT client_ip, visit_no, min(request_time) AS started, max(request_time) AS ended, count(*) AS hits,
       first(url ORDER BY request_time, line_id) AS entry_url, last(url ORDER BY request_time, line_id) AS exit_url
FROM numbered GROUP BY client_ip, visit_no"""

SESSION_FUNNEL_SQL = with_(ACTIONS, """
placed AS (SELECT session_id, kind, row_number() OVER (ORDER BY action_time, line_id) AS place FROM kinds),
searched AS (SELECT session_id, min(place) AS place FROM placed WHERE kind = 'search' GROUP BY session_id),
clicked AS (SELECT session_id, min(p.place) AS place FROM placed p JOIN searched b USING (session_id)
            WHERE kind = 'click' AND p.place > b.place GROUP BY session_id),
ordered AS (SELECT session_id, min(p.place) AS place FROM placed p JOIN clicked b USING (session_id)
            WHERE kind = 'order' AND p.place > b.place GROUP BY session_id),
paid AS (SELECT session_id, min(p.place) AS place FROM placed p JOIN ordered b USING (session_id)
         WHERE kind = 'pay' AND p.place > b.place GROUP BY session_id),
steps AS (SELECT 0 AS step, '' AS kind, count(DISTINCT session_id) AS sessions FROM kinds
          UNION ALL SELECT 1, 'search', count(*) FROM searched UNION ALL SELECT 2, 'click', count(*) FROM clicked
          UNION ALL SELECT 3, 'order', count(*) FROM ordered UNION ALL SELECT 4, 'pay', count(*) FROM paid)""") + """
SELECT a.step, a.kind, a.sessions, CASE WHEN b.sessions > 0 THEN a.sessions / b.sessions END AS rate
FROM steps a JOIN steps b ON a.step = b.step + 1"""

USER_ACTIVITY_STREAKS_SQL = with_(ACTIONS, """
days AS (SELECT DISTINCT user_id, action_date FROM actions),
runs AS (SELECT *, action_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY action_date) AS INTEGER) AS run FROM days),
lengths AS (SELECT user_id, count(*) AS n, min(action_date) AS a, max(action_date) AS b FROM runs GROUP BY user_id, run)""") + """
SELECT user_id, CAST(sum(n) AS BIGINT) AS active_days, min(a) AS first_day, max(b) AS last_day, max(n) AS longest_streak
FROM lengths GROUP BY user_id"""

UNPAID_ORDERS_SQL = with_(ACTIONS, """
ordered AS (SELECT line_id, user_id, action_time, unnest(list_distinct(order_product_ids)) AS product_id FROM kinds WHERE kind = 'order'),
paid AS (SELECT user_id, action_time, unnest(list_distinct(pay_product_ids)) AS product_id FROM kinds WHERE kind = 'pay')""") + """
SELECT line_id, product_id, user_id, action_time AS ordered_at FROM ordered o
WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.user_id = o.user_id AND p.product_id = o.product_id
                  AND p.action_time BETWEEN o.action_time AND o.action_time + INTERVAL 24 HOUR)"""

PAYMENT_ATTRIBUTION_SQL = with_(ACTIONS, """
paid AS (SELECT line_id, user_id, action_time, unnest(list_distinct(pay_product_ids)) AS product_id FROM kinds WHERE kind = 'pay'),
found AS (
  SELECT p.line_id, p.product_id, p.user_id, c.line_id AS click_line_id, c.session_id AS click_session_id,
         CAST(epoch(p.action_time) - epoch(c.action_time) AS BIGINT) AS seconds_between,
         row_number() OVER (PARTITION BY p.line_id, p.product_id ORDER BY c.action_time DESC, c.line_id DESC) AS n
  FROM paid p LEFT JOIN kinds c ON c.kind = 'click' AND c.user_id = p.user_id AND c.click_product_id = p.product_id
    AND (c.action_time < p.action_time OR c.action_time = p.action_time AND c.line_id < p.line_id))""") + """
SELECT * EXCLUDE (n) FROM found WHERE n = 1"""

COHORT_RETENTION_SQL = with_(ACTIONS, """
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', action_date) AS DATE) AS week FROM actions),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)""") + """
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS rate
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week"""

# --- friends -----------------------------------------------------------------------------------

FRIEND_SUGGESTIONS_SQL = with_(_EDGES) + """
SELECT a.owner AS user, b.friend AS suggestion, count(*) AS mutual,
       CAST(row_number() OVER (PARTITION BY a.owner ORDER BY count(*) DESC, b.friend) AS INTEGER) AS rank
FROM edges a JOIN edges b ON a.friend = b.owner
WHERE b.friend <> a.owner AND NOT EXISTS (SELECT 1 FROM edges k WHERE k.owner = a.owner AND k.friend = b.friend)
GROUP BY a.owner, b.friend QUALIFY rank <= 10"""

# --- sales -------------------------------------------------------------------------------------

PRODUCT_SALES_REPORT_SQL = with_(ORDERS) + """
SELECT p.product_id, any_value(p.name) AS name, any_value(p.category) AS category, count(o.line_id) AS lines,
       CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(o.price * o.quantity), 0) AS DECIMAL(38,2)) AS revenue
FROM current_products p LEFT JOIN valid_orders o USING (product_id) GROUP BY p.product_id"""

_DATED_ORDERS = """
dated_orders AS (
  SELECT o.*, price * quantity AS amount, c.category,
         CAST(try_strptime(regexp_extract(file_name, 'orders/([0-9]{8})', 1), '%Y%m%d') AS DATE) AS order_day
  FROM valid_orders o LEFT JOIN current_products c USING (product_id))"""

SALES_CUBE_SQL = with_(ORDERS, _DATED_ORDERS) + " UNION ALL ".join(f"""
SELECT '{level}' AS level, {day} AS order_day, {category} AS category, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM dated_orders GROUP BY {keys}""" for level, day, category, keys in [
    ("day_category", "order_day", "category", "order_day, category"), ("day", "order_day", "NULL", "order_day"),
    ("category", "NULL", "category", "category"), ("total", "NULL", "NULL", "()")])

CUSTOMER_SCORES_SQL = with_(ORDERS, _DATED_ORDERS, """
buyers AS (SELECT user_id, max(order_day) AS last_day, count(DISTINCT order_id) AS orders,
                  CAST(sum(amount) AS DECIMAL(38,2)) AS spend FROM dated_orders GROUP BY user_id)""") + """
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_day NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buyers"""

PRODUCTS_BOUGHT_TOGETHER_SQL = with_(ORDERS, """
held AS (SELECT DISTINCT order_id, product_id FROM valid_orders),
totals AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)""") + """
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders, count(*) / any_value(t.n) AS share,
       CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INTEGER) AS rank
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id JOIN totals t ON t.product_id = a.product_id
GROUP BY a.product_id, b.product_id QUALIFY rank <= 5"""

ORDER_DOCUMENTS_SQL = with_(ORDERS) + """
SELECT order_id, list({'product_id': product_id, 'price': price, 'quantity': quantity} ORDER BY line_id) AS items,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS total
FROM valid_orders GROUP BY order_id"""


def _pad(key: bytes, byte: int) -> str:
    """The key as HMAC mixes it into its inner (0x36) or outer (0x5C) hash, in hexadecimal."""
    return bytes(b ^ byte for b in key.ljust(64, b"\0")).hex()


PSEUDONYMIZED_REQUESTS_SQL = with_(ACCESS) + f"""
SELECT line_id,
       sha256(unhex('{_pad(b"log-share-1", 0x5C)}') || unhex(sha256(unhex('{_pad(b"log-share-1", 0x36)}') || encode(client_ip)))) AS client,
       request_time, f[6] AS method, regexp_extract(url, '^[^?#]*') AS page,
       CASE WHEN len(f) >= 10 AND regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS status,
       CASE WHEN len(f) >= 10 AND regexp_full_match(f[10], '-?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS bytes
FROM requests WHERE request_time IS NOT NULL"""
