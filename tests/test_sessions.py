"""Chat session fold and fair ledger.

The chunked fold must equal a single pass for any chunk size, and the
join-based ledger must equal a straightforward sequential replay.
"""

import datetime as dt

import pandas as pd
import pytest

from shelfwise.plans import ledger, sessions
from shelfwise.sources.store import CHAT_ADMINS, CHAT_MESSAGES, MARKETS, Store


def _collect_sorted(df, key):
    return sorted(map(tuple, df.collect()), key=lambda r: r[key])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chunked_fold_equals_single_pass(spark, request, folder):
    s = Store(spark, request.getfixturevalue(folder))
    whole = sessions.session_fold(s.chat_messages, s.chat_admins, s.markets)
    chunked = sessions.session_fold(s.chat_messages, s.chat_admins, s.markets, chunk_span=1500)
    cols = ["seq", "chat_id", "mode_in", "market_in", "mode_out", "market_out"]
    assert _collect_sorted(whole.select(cols), 0) == _collect_sorted(chunked.select(cols), 0)
    final_whole = sessions.chat_sessions(s.chat_messages, s.chat_admins, s.markets)
    final_chunked = sessions.chat_sessions(s.chat_messages, s.chat_admins, s.markets,
                                           chunk_span=4001)
    assert _collect_sorted(final_whole, 0) == _collect_sorted(final_chunked, 0)


def test_only_busy_chats_are_cut(spark):
    """A made-up busy chat and a quiet one whose few messages lie far apart."""
    at = dt.datetime(2025, 7, 20, 12)
    busy = [(s, at, 10, None, "abc123def0" if s == 2 else "Enter market code" if s == 1 else "70") for s in range(1, 90)]
    busy += [(90, at, 10, None, "Start selling"), (95, at, 10, None, "5"), (300, at, 10, None, "6")]
    quiet = [(1000 * s, at, 20, None, "Enter market code") for s in range(1, 9)]
    messages = spark.createDataFrame(busy + quiet, CHAT_MESSAGES)
    rows = sessions.session_fold(messages, spark.createDataFrame([], CHAT_ADMINS),
                                 spark.createDataFrame(FAIR, MARKETS), chunk_span=20).collect()
    assert len(rows) == len(busy) + len(quiet)
    assert {r.chunk for r in rows if r.chat_id == 20} == {0}
    assert {r.chunk for r in rows if r.chat_id == 10} == {0, 1, 2, 3, 4, 15}
    for r in rows:
        if r.chat_id == 10:
            mode = "auth" if r.seq == 1 else "collect" if r.seq >= 90 else "idle"
            assert (r.mode_out, r.market_out) == (mode, None if r.seq == 1 else 1), r


def _sequential_ledger(msgs: pd.DataFrame) -> dict:
    live, totals, out = {}, {}, {}
    for r in msgs.sort_values("seq").itertuples(index=False):
        seq = int(r.seq)
        if r.ts < r.open_ts:
            out[seq] = ("early", None)
        elif r.ts > r.close_ts:
            out[seq] = ("late", None)
        elif r.kind in ("bad_token", "bad_void"):
            out[seq] = ("rejected", None)
        elif r.kind == "sale":
            m = int(r.market_id)
            live[seq] = (m, int(r.amount), int(r.chat_id))
            totals[m] = totals.get(m, 0) + int(r.amount)
            out[seq] = ("recorded", totals[m])
        else:
            x = int(r.void_id)
            if x in live and x < seq:
                m, amount, owner = live[x]
                if owner != int(r.chat_id):
                    out[seq] = ("not_owner", None)
                else:
                    del live[x]
                    totals[m] -= amount
                    out[seq] = ("voided", totals[m])
            else:
                out[seq] = ("not_found", None)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_equals_sequential_replay(spark, request, folder):
    s = Store(spark, request.getfixturevalue(folder))
    fold_rows = sessions.session_fold(s.chat_messages, s.chat_admins, s.markets)
    msgs = ledger.ledger_messages(fold_rows)
    expected = _sequential_ledger(msgs.toPandas())
    got = ledger.ledger_outcomes(msgs, block_span=50).select("seq", "outcome", "subtotal")
    got = {int(r.seq): (r.outcome, r.subtotal) for r in got.collect()}
    assert got == expected
    assert any(v[0] == "voided" for v in expected.values())


# A made-up fair and two made-up seller chats, following the bot's flow.
FAIR = [(1, "abc123def0", "test fair", "2025-07-20 12:00", "2025-07-20 19:00", "hall 1")]


def _ts(h, m, s=0):
    return dt.datetime(2025, 7, 20, h, m, s)


SCRIPT = [
    (1, _ts(9, 0), 10, "Enter market code"),
    (2, _ts(9, 1), 10, "abc123def0"),
    (3, _ts(9, 2), 10, "Start selling"),
    (4, _ts(9, 3), 20, "Enter market code"),
    (5, _ts(9, 4), 20, "ABC123DEF0"),
    (6, _ts(9, 5), 20, "abc123def0"),
    (7, _ts(9, 6), 20, "Start selling"),
    (11, _ts(12, 0), 10, "150н"),
    (12, _ts(12, 5), 20, "100 200"),
    (13, _ts(12, 6), 20, "-11"),
    (14, _ts(12, 7), 10, "-11"),
    (15, _ts(12, 8), 10, "-11"),
    (16, _ts(12, 9), 10, "-17"),
    (17, _ts(12, 10), 10, "50н"),
    (18, _ts(23, 59, 30), 10, "70"),
    (19, _ts(23, 59, 40), 20, "1.5"),
    (20, _ts(23, 59, 50), 20, "/start"),
    (21, _ts(23, 59, 55), 20, "100"),
]


def test_ledger_scenario(spark):
    messages = spark.createDataFrame(
        [(s, t, c, None, x) for s, t, c, x in SCRIPT], CHAT_MESSAGES)
    markets = spark.createDataFrame(FAIR, MARKETS)
    admins = spark.createDataFrame([], CHAT_ADMINS)
    out = ledger.market_ledger(messages, admins, markets).orderBy("seq").collect()
    got = {r.seq: (r.outcome, r.subtotal) for r in out}
    assert got == {
        11: ("recorded", 150), 12: ("recorded", 450), 13: ("not_owner", None),
        14: ("voided", 300), 15: ("not_found", None), 16: ("not_found", None),
        17: ("recorded", 350), 18: ("late", None), 19: ("late", None),
    }
    codes = sessions.authorize_market_codes(messages, admins, markets).orderBy("seq").collect()
    assert [(r.seq, r.market_id, r.outcome) for r in codes] == [
        (2, 1, "ok"), (5, None, "not_found"), (6, 1, "ok")]
    final = {r.chat_id: (r.mode, r.market_id, r.last_seq)
             for r in sessions.chat_sessions(messages, admins, markets).collect()}
    assert final == {10: ("collect", 1, 18), 20: ("idle", None, 21)}


def test_ledger_goes_on_from_earlier_batches(spark):
    """Subtotals go on from the fair's earlier total, also over several blocks, and
    the earlier payments are read once, whatever is written of the outcome."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # made-up chat, payments and totals
    script = SCRIPT[:-4] + [(18, _ts(12, 11), 10, "-5"), (19, _ts(12, 12), 10, "-6"), (20, _ts(12, 13), 10, "-7")]
    messages = spark.createDataFrame([(s, t, c, None, x) for s, t, c, x in script], CHAT_MESSAGES)
    markets, admins = spark.createDataFrame(FAIR, MARKETS), spark.createDataFrame([], CHAT_ADMINS)
    msgs = ledger.ledger_messages(sessions.session_fold(messages, admins, markets))
    known = "payment_id long, owner long, pay_market long, pay_amount long"
    payments = spark.createDataFrame([(5, 10, 1, 40), (6, 10, 2, 7), (7, 10, 1, 9)], known).mapInArrow(counted, known)
    voided = spark.createDataFrame([(7,)], "payment_id long")
    totals = spark.createDataFrame([(1, 1000), (2, None), (None, 5)], "ev_market long, base long").selectExpr(
        "ev_market", "CAST(base AS decimal(38,0)) AS base")
    outcomes, *others = ledger._decide(msgs, 3, payments, voided, totals)
    got = {r.seq: (r.outcome, r.subtotal) for r in outcomes.collect()}
    assert got == {
        11: ("recorded", 1150), 12: ("recorded", 1450), 13: ("not_owner", None),
        14: ("voided", 1300), 15: ("not_found", None), 16: ("not_found", None),
        17: ("recorded", 1350), 18: ("voided", 1310), 19: ("voided", -7), 20: ("not_found", None)}
    assert [df.count() for df in others] == [3, 3, 6]
    assert read.value == 3


def test_ledger_payments_scenario(spark):
    messages = spark.createDataFrame(
        [(s, t, c, "seller" if c == 10 else None, x) for s, t, c, x in SCRIPT], CHAT_MESSAGES)
    markets = spark.createDataFrame(FAIR, MARKETS)
    admins = spark.createDataFrame([], CHAT_ADMINS)
    rows = ledger.ledger_payments(messages, admins, markets).orderBy("id").collect()
    assert [(r.id, r.market_id, r.date, r.time, r.revenue, r.cash, r.sender_id, r.sender_name)
            for r in rows] == [
        (12, 1, "2025-07-20", "12:05:00", 300, "False", "20", "None"),
        (17, 1, "2025-07-20", "12:10:00", 50, "True", "10", "seller")]
