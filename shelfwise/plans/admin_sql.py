"""Reference SQL (DuckDB dialect) for admin jobs with their default
parameters: the ad-hoc query with ``since = 2025-01-01``, the portal backfill
window of 180 days ending 2025-12-31, and seeding shops 1, 2 and 3."""

ADHOC_SQL_DEFAULT_SQL = """
SELECT shelf_id, COUNT(*) AS lines, SUM(revenue) AS revenue
FROM shelf_sales WHERE date >= DATE '2025-01-01' GROUP BY shelf_id
"""

MISSING_REPORT_DAYS_SQL = """
SELECT x.shelf_id, CAST(x.day AS DATE) AS report_date,
       strftime(x.day, '%Y-%m-%d') AS date_from, strftime(x.day, '%Y-%m-%d') AS date_to
FROM (SELECT shelf_id,
             unnest(generate_series(DATE '2025-07-05', DATE '2025-12-31', INTERVAL 1 DAY)) AS day
      FROM shelves WHERE layout = 'portal') x
WHERE NOT EXISTS (SELECT 1 FROM portal_pages p
                  WHERE p.shelf_id = x.shelf_id AND p.report_date = CAST(x.day AS DATE))
"""

INIT_TABLES_SQL = """
SELECT shelf_id, name FROM shelves
UNION ALL
SELECT v.shelf_id, v.name
FROM (VALUES (1, 'Shelf 1'), (2, 'Shelf 2'), (3, 'Shelf 3')) v(shelf_id, name)
WHERE v.shelf_id NOT IN (SELECT shelf_id FROM shelves WHERE shelf_id IS NOT NULL)
"""
