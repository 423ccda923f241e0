"""Reference SQL (DuckDB dialect) for the chat readers, used by the tests.

Unicode white space is spelled out as a class, since DuckDB's ``\\s`` is
ASCII only: tab to carriage return, next line, and the separator categories.
"""

WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

UNIQUE_MESSAGES = """
SELECT seq, min(chat_id) AS chat_id, min(text) AS text
FROM chat_messages GROUP BY seq
"""

SALE_KINDS = f"""
WITH m AS ({UNIQUE_MESSAGES}),
t AS (
  SELECT seq, chat_id, text, contains(lower(text), 'н') AS is_cash,
         string_split(trim(regexp_replace(replace(lower(text), 'н', ''), '{WS}+', ' ', 'g')),
                      ' ') AS tokens
  FROM m),
v AS (
  SELECT *, coalesce(list_bool_and(list_transform(
              tokens, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                           AND TRY_CAST(x AS HUGEINT) IS NOT NULL)), false) AS valid
  FROM t),
s AS (
  SELECT *, CASE WHEN valid
                 THEN list_sum(list_transform(tokens, lambda x: CAST(x AS HUGEINT))) END AS total,
         regexp_full_match(text, '{WS}*-[0-9]+{WS}*')
           AND TRY_CAST(regexp_extract(text, '-([0-9]+)', 1) AS BIGINT) IS NOT NULL AS void_ok
  FROM v),
k AS (
  SELECT *, CASE
      WHEN NOT coalesce(valid AND total BETWEEN -9223372036854775808 AND 9223372036854775807,
                        false) THEN 'bad_token'
      WHEN contains(text, '-') AND void_ok THEN 'void'
      WHEN contains(text, '-') THEN 'bad_void'
      ELSE 'sale' END AS kind
  FROM s)
SELECT seq, chat_id, kind,
       CASE WHEN kind = 'sale' THEN CAST(total AS BIGINT) END AS amount,
       CASE WHEN kind = 'sale' THEN is_cash END AS cash,
       CASE WHEN kind = 'void' THEN CAST(regexp_extract(text, '-([0-9]+)', 1) AS BIGINT) END
         AS void_id
FROM k
"""

PARSE_SALE_MESSAGES_SQL = f"SELECT seq, chat_id, kind, amount, cash FROM ({SALE_KINDS})"

PARSE_VOID_MESSAGES_SQL = f"SELECT seq, chat_id, void_id FROM ({SALE_KINDS}) WHERE kind = 'void'"

FILTER_ADMIN_REQUESTS_SQL = f"""
SELECT m.seq, m.chat_id, m.text,
       coalesce(m.chat_id IN (SELECT chat_id FROM chat_admins WHERE chat_id IS NOT NULL), false)
         AS allowed
FROM ({UNIQUE_MESSAGES}) m
WHERE m.text IN ('Register market', 'Sales detail by code', 'Sales detail of my market',
                 'Shelf sales report', 'Market sales report')
"""

CHECK_SALE_OWNER_SQL = f"""
SELECT v.seq, v.chat_id, v.void_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM market_payments p WHERE p.id = v.void_id)
              THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM market_payments p
                         WHERE p.id = v.void_id AND trim(p.sender_id) = CAST(v.chat_id AS VARCHAR))
              THEN 'owner'
            ELSE 'not_owner' END AS outcome
FROM ({PARSE_VOID_MESSAGES_SQL}) v
"""

# A registration time: year-month-day-hour:minute, each field one or more digits.
REG_TIME = r"(\d+)-(\d+)-(\d+)-(\d+):(\d+)"


def _reg_time(part: str) -> str:
    fields = ", ".join(f"TRY_CAST(regexp_extract({part}, '{REG_TIME}', {i}) AS INTEGER)"
                       for i in range(1, 6))
    return (f"CASE WHEN regexp_full_match({part}, '{REG_TIME}') "
            f"THEN CAST(try(make_timestamp({fields}, 0)) AS TIMESTAMP) END")


PARSE_MARKET_REGISTRATIONS_SQL = f"""
WITH m AS ({UNIQUE_MESSAGES}),
p AS (
  SELECT seq, chat_id,
         list_transform(string_split(lower(text), ','),
                        lambda x: trim(regexp_replace(x, '{WS}+', ' ', 'g'))) AS parts
  FROM m),
t AS (
  SELECT seq, chat_id, parts,
         {_reg_time("parts[2]")} AS start_ts,
         {_reg_time("parts[3]")} AS end_ts,
         trim(array_to_string(parts[4:], ' ')) AS rest
  FROM p),
o AS (
  SELECT *, coalesce(start_ts IS NOT NULL AND end_ts IS NOT NULL, false) AS ok FROM t)
SELECT seq, chat_id, ok,
       CASE WHEN start_ts IS NULL THEN 'bad_start' WHEN end_ts IS NULL THEN 'bad_end' END
         AS reason,
       CASE WHEN ok THEN parts[1] END AS name,
       CASE WHEN ok THEN start_ts END AS start_ts,
       CASE WHEN ok THEN end_ts END AS end_ts,
       CASE WHEN ok AND rest <> '' THEN rest END AS location
FROM o
"""
