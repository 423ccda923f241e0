"""Reference SQL (DuckDB dialect) for the shop reports, over tables registered
under their store names.  Each constant states what the report returns with
the jobs' default parameters (year 2025, month 9, as-of 2025-09-30), written
independently of the DataFrame plans so tests can compare the two."""

SALES_WITH_SHELF_SQL = """
SELECT s.id, s.shelf_id, h.name AS shelf_name, s.name, s.count, s.revenue, s.date
FROM shelf_sales s JOIN shelves h ON s.shelf_id = h.shelf_id
"""

REVENUE_BY_SHELF_SQL = """
SELECT h.name AS shelf_name, CAST(SUM(s.revenue) AS DECIMAL(28,2)) AS total_revenue
FROM shelf_sales s JOIN shelves h ON s.shelf_id = h.shelf_id
GROUP BY h.name
"""

REVENUE_BY_DATE_SQL = """
SELECT date, CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM shelf_sales GROUP BY date ORDER BY date
"""

REVENUE_BY_MONTH_SHELF_SQL = """
SELECT h.name AS shelf_name, strftime(s.date, '%Y-%m') AS month,
       CAST(SUM(s.revenue) AS DECIMAL(28,2)) AS total_revenue
FROM shelf_sales s JOIN shelves h ON s.shelf_id = h.shelf_id
GROUP BY 1, 2 ORDER BY month, shelf_name
"""

AVG_MONTHLY_REVENUE_SQL = """
SELECT CAST(AVG(t) AS DOUBLE) AS average_monthly_revenue
FROM (SELECT SUM(revenue) AS t FROM shelf_sales
      WHERE date >= DATE '2025-01-01' AND date < DATE '2026-01-01'
      GROUP BY date_trunc('month', date)) m
"""

# Means are rounded half-even in exact integer cents, not through doubles.
AVG_MONTHLY_REVENUE_BY_SHELF_SQL = """
WITH monthly AS (
  SELECT shelf_id, date_trunc('month', date) AS m, SUM(revenue) AS t
  FROM shelf_sales WHERE date >= DATE '2025-01-01' AND date < DATE '2026-01-01'
  GROUP BY 1, 2),
named AS (
  SELECT h.name AS shelf_name, CAST(SUM(t * 100) AS HUGEINT) AS c, COUNT(t) AS n
  FROM monthly JOIN shelves h ON monthly.shelf_id = h.shelf_id GROUP BY h.name)
SELECT shelf_name,
       CAST(CAST(CASE WHEN n = 0 THEN NULL
                      WHEN 2 * (c - n * floor(c / n)) > n THEN floor(c / n) + 1
                      WHEN 2 * (c - n * floor(c / n)) = n THEN floor(c / n) + (floor(c / n) % 2)
                      ELSE floor(c / n) END AS HUGEINT) AS DECIMAL(38,2)) / 100
         AS average_monthly_revenue
FROM named
"""

AVG_MONTHLY_REVENUE_TOTAL_SQL = f"""
SELECT CAST(SUM(average_monthly_revenue) AS DECIMAL(38,2)) AS average_monthly_revenue_total
FROM ({AVG_MONTHLY_REVENUE_BY_SHELF_SQL}) r
"""

DAILY_SALES_IN_MONTH_SQL = """
SELECT strftime(s.date, '%m-%d') AS day, h.name AS shelf_name,
       CAST(SUM(s.revenue) AS DECIMAL(28,2)) AS total_revenue, COUNT(*) AS num_sales
FROM shelf_sales s JOIN shelves h ON s.shelf_id = h.shelf_id
WHERE month(s.date) = 9
GROUP BY 1, 2 ORDER BY day, shelf_name
"""

MONTHLY_SALES_IN_YEAR_SQL = """
SELECT strftime(s.date, '%Y-%m') AS month, h.name AS shelf_name,
       CAST(SUM(s.revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(s.count) AS BIGINT) AS num_sales
FROM shelf_sales s JOIN shelves h ON s.shelf_id = h.shelf_id
WHERE s.date >= DATE '2025-01-01' AND s.date < DATE '2026-01-01'
GROUP BY 1, 2 ORDER BY month, shelf_name
"""

YEARLY_SALES_ROLLUP_SQL = """
SELECT strftime(s.date, '%Y-%m') AS month, h.name AS shelf_name,
       CAST(GROUPING(strftime(s.date, '%Y-%m'), h.name) AS INTEGER) AS level,
       CAST(SUM(s.revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(s.count) AS BIGINT) AS num_sales
FROM shelf_sales s JOIN shelves h ON s.shelf_id = h.shelf_id
WHERE s.date >= DATE '2025-01-01' AND s.date < DATE '2026-01-01'
GROUP BY ROLLUP (strftime(s.date, '%Y-%m'), h.name)
HAVING COUNT(*) > 0
ORDER BY month NULLS LAST, shelf_name NULLS LAST
"""

PREVIOUS_DAY_SALES_SQL = """
SELECT h.name AS shelf_name, CAST(SUM(s.revenue) AS DECIMAL(28,2)) AS total_revenue,
       DATE '2025-09-29' AS date
FROM shelf_sales s JOIN shelves h ON s.shelf_id = h.shelf_id
WHERE s.date = DATE '2025-09-29'
GROUP BY h.name
"""

TOP_PRODUCTS_SQL = """
SELECT name AS product_name, CAST(SUM(count) AS BIGINT) AS total_sales,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM shelf_sales GROUP BY name
ORDER BY total_sales DESC NULLS LAST, product_name LIMIT 5
"""

ADVANCE_CURSORS_SQL = """
SELECT h.shelf_id, m.last_date, COALESCE(m.last_date, DATE '2000-01-01') AS effective_date
FROM shelves h
LEFT JOIN (SELECT shelf_id, MAX(date) AS last_date FROM shelf_sales GROUP BY shelf_id) m
  ON h.shelf_id = m.shelf_id
"""
