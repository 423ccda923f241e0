"""Decoding reports quickly and in bounded memory must not change what is read."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import UNICODE_WS_RUN, remove_whitespace
from shelfwise.operators import arrow_map
from shelfwise.sources import html_tables

# Made-up markup; some of it is broken on purpose.
PLAIN = [
    '<table><TR><td class="a&amp;b">1 &lt; 2</td><td id="x" class="c">a <b>b</b><td>open</table> after',
    '<table id="t"><tr><th>x<table><tr><td>inner</td></tr></table>y</th></tr></table>',
]
OTHER = [
    "<table><tr><td class='q'>1</td><td a=b>2</td></tr></table>",
    "<table><tr><td>1 < 2</td><!-- <td>no</td> --><td/>3</tr></table>",
    '<table><tr><td><script>"<td>no</td>"</script>yes</td></tr></table>',
    "<table><tr><td>cut off</td",
]


def _parsed(html, **wanted):
    scanner = html_tables._TableScanner(wanted.get("position"), None, None)
    scanner.feed(html)
    scanner.finish()
    return scanner.count, scanner.rows


@pytest.mark.parametrize("html", PLAIN + OTHER)
def test_tables_read_as_the_parser_reads_them(html):
    assert html_tables.report_table(html, position=0) == _parsed(html, position=0)


def test_plain_markup_needs_no_parser(monkeypatch):
    monkeypatch.setattr(html_tables._TableScanner, "feed", None)
    for html in PLAIN:
        assert html_tables.report_table(html, position=0)[1]


def test_rows_are_decoded_a_few_at_a_time():
    class Frame:
        def mapInArrow(self, run, schema):
            return run

    schema = T.StructType([T.StructField("n", T.LongType())])
    run = arrow_map.map_rows(Frame(), lambda row: row if row["n"] % 2 else None, schema)
    out = list(run(iter([pa.RecordBatch.from_pydict({"n": list(range(1001))})])))
    assert max(b.num_rows for b in out) <= arrow_map.ROWS_AT_ONCE
    assert [n for b in out for n in b["n"].to_pylist()] == list(range(1, 1001, 2))


def test_every_unicode_space_is_removed(spark):
    letters = spark.createDataFrame([(f"1{chr(c)}2",) for c in range(1, 0x3100)], "c string")
    wrong = letters.where(remove_whitespace("c") != F.regexp_replace("c", UNICODE_WS_RUN, ""))
    assert wrong.count() == 0
