"""Rules worked out by hand: outline numbers, large amounts, returns, mail parts."""

import decimal
from email.message import EmailMessage

from shelfwise.functions.text import strip_outline_number
from shelfwise.operators.heavy_hitters import approx_top_k
from shelfwise.operators.prefix import running_sum
from shelfwise.plans import markets
from shelfwise.sources.mail import body_fields


def test_outline_numbers_are_not_sizes(spark):
    names = spark.createDataFrame([("1.2. ring",), ("3.5 mm ring",), ("7. pin",), ("12.5",)], "name string")
    got = [r[0] for r in names.select(strip_outline_number("name")).collect()]
    assert got == ["ring", "3.5 mm ring", "pin", "12.5"]


def test_a_large_return_never_tops_the_list(spark):
    rows = [(f"p{i:04d}", 1) for i in range(3000)] + [("a first in order", -100_000)]
    got = approx_top_k(spark.createDataFrame(rows, "key string, weight bigint"), "key", "weight", 5, 0.001)
    assert "a first in order" not in {r.key for r in got.collect()}


def test_running_totals_pass_the_largest_bigint(spark):
    rows = spark.createDataFrame([(1, 1, 9223372036854775807), (1, 2, 100)], "k int, o bigint, v bigint")
    got = running_sum(rows, ["k"], "o", rows.v.cast("decimal(38,0)"), "total").orderBy("o").collect()
    assert [r.total for r in got] == [decimal.Decimal(2**63 - 1), decimal.Decimal(2**63 + 99)]


def test_an_html_part_with_a_name_is_the_body():
    mail = EmailMessage()  # made up for this test
    mail.set_content("plain")
    mail.add_attachment("<p>report</p>", subtype="html", filename="report.html")
    html, attachments = body_fields(mail.as_bytes())
    assert "report" in html
    assert [name for name, _ in attachments] == ["report.html"]


def test_payment_types_of_a_fair_by_day(spark):
    fairs = spark.createDataFrame([(4,)], "market_id bigint")
    paid = spark.createDataFrame(
        [(4, "2025-05-02", 30, "t"), (4, "2025-05-02", 12, "False"), (4, "2025-05-02", None, "True"),
         (4, "2025-05-01", 9, "maybe"), (8, "2025-05-01", 1000, "True")],
        "market_id bigint, date string, revenue bigint, cash string")
    assert [tuple(r) for r in markets.payment_type_by_day(fairs, paid).collect()] == [
        (4, "2025-05-01", 0, 0, 9, 1), (4, "2025-05-02", 30, 12, 42, 3)]


def test_revenue_split_of_a_fair(spark):
    fairs = spark.createDataFrame([(1, "spring FAIR", "d1"), (2, "empty", "d2")],
                                  "market_id bigint, name string, start_date string")
    paid = spark.createDataFrame([(1, 100, "True"), (1, 40, "0"), (1, 5, "yes"), (1, None, "1"), (9, 7, "t")],
                                 "market_id bigint, revenue bigint, cash string")
    assert [tuple(r) for r in markets.market_revenue_split(fairs, paid).collect()] == [
        (1, "Spring fair", "d1", 100, 40, 145), (2, "Empty", "d2", 0, 0, 0)]
