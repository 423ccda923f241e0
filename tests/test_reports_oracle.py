"""Shop and fair reports and chat readers compared with independent SQL over
the same tables."""

import pytest

from shelfwise import jobs
from shelfwise.plans import chat_sql, markets_sql, repairs_sql, reports_sql
from tests.compare import assert_same, duck

CASES = [
    ("sales_with_shelf", reports_sql.SALES_WITH_SHELF_SQL, False),
    ("revenue_by_shelf", reports_sql.REVENUE_BY_SHELF_SQL, False),
    ("revenue_by_date", reports_sql.REVENUE_BY_DATE_SQL, True),
    ("revenue_by_month_shelf", reports_sql.REVENUE_BY_MONTH_SHELF_SQL, True),
    ("avg_monthly_revenue", reports_sql.AVG_MONTHLY_REVENUE_SQL, False),
    ("avg_monthly_revenue_by_shelf", reports_sql.AVG_MONTHLY_REVENUE_BY_SHELF_SQL, False),
    ("avg_monthly_revenue_total", reports_sql.AVG_MONTHLY_REVENUE_TOTAL_SQL, False),
    ("daily_sales_in_month", reports_sql.DAILY_SALES_IN_MONTH_SQL, True),
    ("monthly_sales_in_year", reports_sql.MONTHLY_SALES_IN_YEAR_SQL, True),
    ("yearly_sales_rollup", reports_sql.YEARLY_SALES_ROLLUP_SQL, True),
    ("previous_day_sales", reports_sql.PREVIOUS_DAY_SALES_SQL, False),
    ("top_products", reports_sql.TOP_PRODUCTS_SQL, True),
    ("advance_cursors", reports_sql.ADVANCE_CURSORS_SQL, False),
    ("read_markets", markets_sql.READ_MARKETS_SQL, False),
    ("read_market_payments", markets_sql.READ_MARKET_PAYMENTS_SQL, False),
    ("list_markets", markets_sql.LIST_MARKETS_SQL, True),
    ("market_status", markets_sql.MARKET_STATUS_SQL, False),
    ("markets_with_sales", markets_sql.MARKETS_WITH_SALES_SQL, False),
    ("market_subtotal", markets_sql.MARKET_SUBTOTAL_SQL, False),
    ("sales_by_market_code", markets_sql.SALES_BY_MARKET_CODE_SQL, False),
    ("market_sales_by_day", markets_sql.MARKET_SALES_BY_DAY_SQL, False),
    ("market_detail_report", markets_sql.MARKET_DETAIL_REPORT_SQL, False),
    ("market_sale_by_id", markets_sql.MARKET_SALE_BY_ID_SQL, False),
    ("running_market_subtotal", markets_sql.RUNNING_MARKET_SUBTOTAL_SQL, False),
    ("audit_payment_windows", markets_sql.AUDIT_PAYMENT_WINDOWS_SQL, False),
    ("suspect_payments", markets_sql.SUSPECT_PAYMENTS_SQL, False),
    ("resolve_market_codes", markets_sql.RESOLVE_MARKET_CODES_SQL, False),
    ("parse_sale_messages", chat_sql.PARSE_SALE_MESSAGES_SQL, False),
    ("parse_void_messages", chat_sql.PARSE_VOID_MESSAGES_SQL, False),
    ("filter_admin_requests", chat_sql.FILTER_ADMIN_REQUESTS_SQL, False),
    ("check_sale_owner", chat_sql.CHECK_SALE_OWNER_SQL, False),
    ("remove_double_loads", repairs_sql.REMOVE_DOUBLE_LOADS_SQL, False),
    ("product_catalogue", repairs_sql.PRODUCT_CATALOGUE_SQL, False),
    ("income_statement", repairs_sql.INCOME_STATEMENT_SQL, False),
    ("migrate_legacy_store", repairs_sql.MIGRATE_LEGACY_STORE_SQL, False),
    ("parse_market_registrations", chat_sql.PARSE_MARKET_REGISTRATIONS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql, ordered):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql, ordered)
