"""Reference SQL (DuckDB) for store repairs, the product catalogue, the income
statement and the migration."""

REMOVE_DOUBLE_LOADS_SQL = """
WITH told AS (
    SELECT *, COALESCE(date < MAX(date) OVER (PARTITION BY shelf_id ORDER BY id), FALSE) AS late
    FROM shelf_sales)
SELECT late.id, MIN(kept.id) AS kept_id, late.shelf_id, late.name, late.count, late.revenue, late.date
FROM told AS late JOIN told AS kept
  ON late.late AND NOT kept.late AND late.shelf_id = kept.shelf_id AND late.date = kept.date
 AND late.name IS NOT DISTINCT FROM kept.name AND late.count IS NOT DISTINCT FROM kept.count
 AND late.revenue IS NOT DISTINCT FROM kept.revenue
GROUP BY ALL
"""

PRODUCT_CATALOGUE_SQL = """
WITH keyed AS (
    SELECT *, REPLACE(LOWER(TRIM(REGEXP_REPLACE(name, '[\\s\\x{00A0}]+', ' ', 'g'))), 'ё', 'е') AS product
    FROM shelf_sales),
named AS (SELECT product, name, COUNT(*) AS num_lines FROM keyed GROUP BY ALL),
chosen AS (SELECT * FROM named QUALIFY ROW_NUMBER() OVER (PARTITION BY product ORDER BY num_lines DESC, name) = 1),
totals AS (SELECT product, SUM(count) AS units, SUM(revenue) AS revenue FROM keyed GROUP BY product)
SELECT n.name, c.name AS product_name, n.num_lines, t.units, t.revenue
FROM named n JOIN chosen c ON n.product IS NOT DISTINCT FROM c.product
JOIN totals t ON n.product IS NOT DISTINCT FROM t.product
"""

INCOME_STATEMENT_SQL = """
WITH income AS (
    SELECT STRFTIME(date, '%Y-%m') AS period, revenue AS shop, NULL AS fair FROM shelf_sales WHERE YEAR(date) = 2025
    UNION ALL
    SELECT STRFTIME(TRY_CAST(date AS DATE), '%Y-%m'), NULL, COALESCE(revenue, 0) FROM market_payments
    WHERE YEAR(TRY_CAST(date AS DATE)) = 2025),
months AS (SELECT period, SUM(shop) AS shop, SUM(fair) AS fair FROM income GROUP BY period)
SELECT period, COALESCE(shop, 0), COALESCE(fair, 0), COALESCE(shop, 0) + COALESCE(fair, 0) FROM months
UNION ALL
SELECT 'average', ROUND_EVEN(AVG(shop), 2), ROUND_EVEN(AVG(fair), 2),
       ROUND_EVEN(AVG(COALESCE(shop, 0) + COALESCE(fair, 0)), 2)
FROM months HAVING COUNT(*) > 0
"""

MIGRATE_LEGACY_STORE_SQL = """
WITH fairs AS (
    SELECT market_id, TRY_STRPTIME(start_date, '%Y-%m-%d %H:%M') IS NULL
                      OR TRY_STRPTIME(end_date, '%Y-%m-%d %H:%M') IS NULL AS bad
    FROM markets),
payments AS (
    SELECT id, TRY_STRPTIME(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NULL AS bad,
           market_id IN (SELECT market_id FROM fairs WHERE NOT bad) AS known
    FROM market_payments)
SELECT 'shelf_sales' AS table_name, id AS row_id, 'unknown_parent' AS reason FROM shelf_sales
WHERE shelf_id IS NULL OR shelf_id NOT IN (SELECT shelf_id FROM shelves)
UNION ALL SELECT 'markets', market_id, 'bad_date' FROM fairs WHERE bad
UNION ALL SELECT 'market_payments', id, CASE WHEN bad THEN 'bad_date' ELSE 'unknown_parent' END
FROM payments WHERE bad OR known IS NOT TRUE
"""
