"""Reference SQL (DuckDB dialect) for the fair reports, with the jobs'
default parameters (status time 2025-09-06 20:00; codes: every code in the
fair table; requested ids: the ids named by chat void requests)."""

TYPED_MARKETS = """
SELECT market_id, hash, name,
       try_strptime(start_date, '%Y-%m-%d %H:%M') AS start_ts,
       try_strptime(end_date, '%Y-%m-%d %H:%M') AS end_ts,
       CASE WHEN location = 'None' OR trim(location) = '' THEN NULL ELSE location END
         AS location,
       try_strptime(start_date, '%Y-%m-%d %H:%M') - INTERVAL 4 HOUR AS open_ts,
       CAST(CAST(try_strptime(end_date, '%Y-%m-%d %H:%M') AS DATE) AS TIMESTAMP)
         + INTERVAL 23 HOUR + INTERVAL 59 MINUTE AS close_ts
FROM markets
"""

READ_MARKETS_SQL = TYPED_MARKETS

READ_MARKET_PAYMENTS_SQL = """
SELECT id, market_id, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts, revenue,
       CASE WHEN cash IN ('1', 't', 'true', 'True') THEN TRUE
            WHEN cash IN ('0', 'f', 'false', 'False') THEN FALSE END AS cash,
       cash AS cash_raw,
       CASE WHEN regexp_full_match(trim(sender_id), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(sender_id) AS BIGINT) END AS sender_id,
       CASE WHEN sender_name = 'None' THEN NULL ELSE sender_name END AS sender_name
FROM market_payments
"""

LIST_MARKETS_SQL = f"""
SELECT market_id, hash, upper(substr(name, 1, 1)) || lower(substr(name, 2)) AS display_name,
       start_ts, end_ts, location
FROM ({TYPED_MARKETS}) m ORDER BY market_id
"""

MARKET_STATUS_SQL = f"""
SELECT market_id, open_ts, close_ts,
       TIMESTAMP '2025-09-06 20:00:00' <= open_ts AS not_started,
       open_ts <= TIMESTAMP '2025-09-06 20:00:00' AND TIMESTAMP '2025-09-06 20:00:00' <= close_ts
         AS running,
       TIMESTAMP '2025-09-06 20:00:00' >= close_ts AS ended
FROM ({TYPED_MARKETS}) m
"""

MARKETS_WITH_SALES_SQL = """
SELECT m.market_id, m.name, p.id AS payment_id, p.date, p.time, p.revenue, p.cash, p.sender_id
FROM markets m LEFT JOIN market_payments p ON m.market_id = p.market_id
"""

CODE_OWNERS = "SELECT hash AS code, MIN(market_id) AS market_id FROM markets GROUP BY hash"

MARKET_SUBTOTAL_SQL = f"""
SELECT o.code, o.market_id, CAST(t.subtotal AS BIGINT) AS subtotal
FROM ({CODE_OWNERS}) o
LEFT JOIN (SELECT market_id, SUM(revenue) AS subtotal FROM market_payments GROUP BY market_id) t
  ON o.market_id = t.market_id
"""

SALES_BY_MARKET_CODE_SQL = f"""
SELECT p.id, p.market_id, p.date, p.time, p.revenue, p.cash, p.sender_id, p.sender_name
FROM market_payments p WHERE p.market_id IN (SELECT market_id FROM ({CODE_OWNERS}) o)
"""

DAY_GROUPS = """
SELECT p.market_id, p.date,
       list({'id': p.id, 'time': p.time, 'revenue': p.revenue,
             'cash': COALESCE(p.cash = 'True', FALSE)}
            ORDER BY p.id) AS payments,
       SUM(p.revenue) AS day_total
FROM market_payments p WHERE p.market_id IN (SELECT market_id FROM markets)
GROUP BY p.market_id, p.date
"""

MARKET_SALES_BY_DAY_SQL = f"SELECT market_id, date, payments FROM ({DAY_GROUPS}) d"

MARKET_DETAIL_REPORT_SQL = f"""
SELECT d.market_id, upper(substr(m.name, 1, 1)) || lower(substr(m.name, 2)) AS market_name,
       d.date, CAST(d.day_total AS BIGINT) AS day_total, CAST(t.total AS BIGINT) AS market_total,
       d.payments
FROM ({DAY_GROUPS}) d
JOIN markets m ON d.market_id = m.market_id
JOIN (SELECT market_id, SUM(revenue) AS total FROM market_payments GROUP BY market_id) t
  ON d.market_id = t.market_id
WHERE d.market_id IN (SELECT market_id FROM ({CODE_OWNERS}) o)
"""

# Void requests: the whole (padded) text is '-<digits>' fitting a bigint.
VOID_REQUESTS = r"""
SELECT DISTINCT seq, chat_id,
       CAST(regexp_extract(text, '^[\s\x{00a0}]*-([0-9]+)[\s\x{00a0}]*$', 1) AS BIGINT) AS void_id
FROM chat_messages
WHERE regexp_full_match(text, '[\s\x{00a0}]*-[0-9]+[\s\x{00a0}]*')
  AND TRY_CAST(regexp_extract(text, '^[\s\x{00a0}]*-([0-9]+)[\s\x{00a0}]*$', 1) AS BIGINT)
      IS NOT NULL
"""

MARKET_SALE_BY_ID_SQL = f"""
SELECT p.id, p.market_id, p.date, p.time, p.revenue, p.cash, p.sender_id, p.sender_name
FROM market_payments p WHERE p.id IN (SELECT void_id FROM ({VOID_REQUESTS}) v)
"""

RUNNING_MARKET_SUBTOTAL_SQL = """
SELECT id, market_id, revenue,
       CAST(SUM(COALESCE(revenue, 0)) OVER (PARTITION BY market_id ORDER BY id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM market_payments
"""

AUDIT_PAYMENT_WINDOWS_SQL = f"""
SELECT p.id, p.market_id, try_strptime(p.date || ' ' || p.time, '%Y-%m-%d %H:%M:%S') AS ts,
       m.open_ts, m.close_ts,
       CASE WHEN m.market_id IS NULL THEN 'unknown_market'
            WHEN try_strptime(p.date || ' ' || p.time, '%Y-%m-%d %H:%M:%S') IS NULL
              OR m.open_ts IS NULL OR m.close_ts IS NULL THEN NULL
            WHEN try_strptime(p.date || ' ' || p.time, '%Y-%m-%d %H:%M:%S') < m.open_ts
              THEN 'early'
            WHEN try_strptime(p.date || ' ' || p.time, '%Y-%m-%d %H:%M:%S') > m.close_ts
              THEN 'late'
            ELSE 'accepted' END AS outcome
FROM market_payments p LEFT JOIN ({TYPED_MARKETS}) m ON p.market_id = m.market_id
"""

RESOLVE_MARKET_CODES_SQL = f"""
SELECT t.code, o.market_id
FROM (SELECT DISTINCT text AS code FROM chat_messages) t
LEFT JOIN ({CODE_OWNERS}) o ON t.code = o.code
"""

SUSPECT_PAYMENTS_SQL = """
WITH typical AS (
    SELECT market_id, QUANTILE_DISC(revenue, 0.5) AS typical FROM market_payments WHERE revenue > 0 GROUP BY market_id),
judged AS (
    SELECT p.*, t.typical, COALESCE(p.revenue > 0 AND p.revenue >= 10 * t.typical, FALSE) AS suspect
    FROM market_payments p LEFT JOIN typical t USING (market_id)),
totals AS (
    SELECT market_id, SUM(revenue) AS total, COALESCE(SUM(revenue) FILTER (NOT suspect), 0) AS rest
    FROM judged GROUP BY market_id)
SELECT id, market_id, date, time, revenue, sender_id, sender_name, typical, total, rest
FROM judged JOIN totals USING (market_id) WHERE suspect
"""
