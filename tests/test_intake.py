"""Parsing of RFQ messages, trade feed lines and the static files."""

from __future__ import annotations

import datetime as dt

from quotesight.sources.rfqs import classify_messages, rfq_side_flags, split_messages
from quotesight.sources.static import counterparty_rejects, load_counterparties, load_instruments
from quotesight.sources.trades import classify_trade_lines, parse_trade_lines

T0 = dt.datetime(2024, 3, 1, 23, 30, 0)

# Made-up messages for the test, several deliberately broken.
MESSAGES = [
    (1, "{'side': 'B', 'price': 99.125, 'qty': 12000, 'entityId': 4611686018427387905, "
        "'traderId': 6917529027641081857, 'instrumentId': 'XS9900000025', 'id': 'Q1'}"),
    (2, '{"id": "Q2", "instrumentId": "X", "traderId": "9223372036854775807", "entityId": 1, '
        '"qty": "450000.9", "price": "101.5", "side": "S", "venue": "extra"}'),
    (3, '{id: "Q3", instrumentId: "X", traderId: 1, entityId: 2, qty: -7.9, price: 100, side: "b"}'),
    (4, ""),
    (5, "   \n"),
    (6, "PING"),
    (7, '{"id": "Q7", "instrumentId": "X", "traderId": 1'),
    (8, '{"id": "Q8", "instrumentId": "X", "traderId": 1, "entityId": 2, "qty": 1, "price": 1.0}'),
    (9, '{"id": null, "instrumentId": "X", "traderId": 1, "entityId": 2, "qty": 1, "price": 1.0, "side": "B"}'),
    (10, '{"id": "Q10", "instrumentId": "X", "traderId": 9223372036854775808, "entityId": 2, "qty": 1, "price": 1.0, "side": "B"}'),
    (11, '{"id": "Q11", "instrumentId": "X", "traderId": 1, "entityId": 2, "qty": "lots", "price": 1.0, "side": "B"}'),
    (12, '{"id": "Q12", "instrumentId": "X", "traderId": 1, "entityId": 2, "qty": 1, "price": 1.0, "side": "B"} trailing'),
    (13, '{"id": "Q13"}{"id": "Q14"}'),
    (14, ' {"id": 77, "instrumentId": "x ", "traderId": 1, "entityId": 2, "qty": 1, "price": 1.0, "side": " S"}\n'),
    (15, '{"id": "Qä-15", "instrumentId": "X", "traderId": 1, "entityId": 2, "qty": 1, "price": 1.0, "side": "BUY"}'),
]


def _messages(spark):
    return spark.createDataFrame([(o, T0, v) for o, v in MESSAGES], "msg_offset long, received_at timestamp, value string")


def test_valid_messages_are_typed_exactly(spark):
    rfqs, _ = split_messages(_messages(spark))
    got = {r.msg_offset: r for r in rfqs.collect()}
    assert sorted(got) == [1, 2, 3, 14, 15]
    r = got[1]
    assert (r.id, r.isin, r.traderId, r.entityId, r.quantity, r.price, r.side) == (
        "Q1", "XS9900000025", 6917529027641081857, 4611686018427387905, 12000, 99.125, "B"
    )
    assert r.asOf == dt.date(2024, 3, 1)
    assert got[2].traderId == 9223372036854775807 and got[2].quantity == 450000 and got[2].price == 101.5
    assert got[3].quantity == -7 and got[3].side == "b"
    assert got[14].id == "77" and got[14].isin == "x " and got[14].side == " S"
    assert got[15].id == "Qä-15"


def test_every_message_is_accepted_or_rejected_once(spark):
    classified = classify_messages(_messages(spark))
    reasons = {r.msg_offset: r.reason for r in classified.collect()}
    assert reasons[4] == reasons[5] == "blank"
    for o in (6, 7, 12, 13):
        assert reasons[o] == "malformed", o
    assert reasons[8] == reasons[9] == "missing_field"
    assert reasons[10] == reasons[11] == "bad_number"
    rfqs, rejects = split_messages(_messages(spark))
    good = {r.msg_offset for r in rfqs.collect()}
    bad = {r.msg_offset for r in rejects.collect()}
    assert not good & bad and good | bad == {o for o, _ in MESSAGES}
    assert {r.value for r in rejects.collect()} >= {"PING", ""}


def test_side_flags_are_exact(spark):
    rfqs, _ = split_messages(_messages(spark))
    flags = {r.msg_offset: (r.isBuySide, r.isSellSide) for r in rfq_side_flags(rfqs).collect()}
    assert flags[1] == (True, False)
    assert flags[2] == (False, True)
    assert flags[3] == flags[14] == flags[15] == (False, False)


# Made-up feed lines for the test, several deliberately broken.
FEED = [
    (1, "{'TraderId':3325714780649349118, 'EntityId':5340242308838084064, 'MsgType':35, 'TradeReportId':46746474503161390, "
        "'PreviouslyReported':'N', 'SecurityID':'IEKH55SK2HW2', 'SecurityIdSource':4, 'LastQty':150000, 'LastPx':111, "
        "'TradeDate':'2024-01-01', 'TransactTime':'20240101-08:44:05', 'NoSides':1, 'Side':'2', 'OrderID':15913035832864481, 'Currency':'USD'}"),
    (2, '{"TraderId": 1, "EntityId": 2, "SecurityID": "X ", "LastQty": 5, "TradeDate": "20240301", "Side": 1, "Unknown": true}'),
    (3, "{'TraderId':1, 'EntityId':null, 'TradeDate':'2024-02-30', 'Currency':'eur'}"),
    (4, ""),
    (5, "   "),
    (6, "{'TraderId':1, 'EntityId':2, 'SecurityID':'cut"),
    (7, "null"),
    (8, "{'TraderId':1} {'TraderId':2}"),
]


def test_trade_lines(spark):
    lines = spark.createDataFrame([(n, "trades-2024-01-01.json", l) for n, l in FEED], "line_no long, file_name string, line string")
    status = {r.line_no: r.status for r in classify_trade_lines(lines).collect()}
    assert status == {1: "loaded", 2: "loaded", 3: "loaded", 4: "blank", 5: "blank", 6: "rejected", 7: "rejected", 8: "rejected"}
    rows = {r.line_no: r for r in parse_trade_lines(lines).collect()}
    r = rows[1]
    assert r.TraderId == 3325714780649349118 and r.TradeReportId == 46746474503161390 and r.OrderID == 15913035832864481
    assert r.MsgType == "35" and r.SecurityIdSource == "4" and r.NoSides == "1" and r.Side == "2"
    assert r.LastPx == 111.0 and r.TradeDate == dt.date(2024, 1, 1) and r.MsgType == "35"
    assert rows[2].TradeDate is None and rows[2].LastQty == 5 and rows[2].SecurityID == "X " and rows[2].Side == "1"
    assert rows[2].MsgType is None and rows[2].PreviouslyReported is None
    assert rows[3].EntityId is None and rows[3].TradeDate is None and rows[3].Currency == "eur"


def test_counterparty_lines(spark):
    # Made-up static lines for the test.
    lines = spark.createDataFrame(
        [
            (1, "traderId,traderName,legalEntityId,legalEntityName"),
            (2, "11,Ann Lee,100,Alpha AG"),
            (3, "11,Ann Lee,100,Alpha AG"),
            (4, "11,Ann Lee,200,Beta AG"),
            (5, ""),
            (6, "12,Bo Li,n/a,Gamma AG"),
            (7, '13,"Lee, Ann",300,Delta'),
            (8, "traderId,traderName,legalEntityId,legalEntityName"),
            (9, ",No Id,300,Delta"),
            (10, "-14,Neg,9223372036854775807,Omega\r"),
            (11, "15,Big,9223372036854775808,Omega"),
        ],
        "line_no long, line string",
    )
    valid = sorted((r.line_no, r.traderId, r.entityId) for r in load_counterparties(lines).collect())
    assert valid == [(2, 11, 100), (3, 11, 100), (4, 11, 200), (10, -14, 9223372036854775807)]
    assert sorted(r.line_no for r in counterparty_rejects(lines).collect()) == [6, 7, 9, 11]


def test_instrument_lines(spark):
    # Made-up static lines for the test.
    header = "isin,issuer,ticker,currency,coupon,maturity,country,sector,rating,price,amountOutstanding,lastUpdated"
    lines = spark.createDataFrame(
        [
            (1, header),
            (2, "NL9KHKG1K0C5,Grahul Capital,GRAH,EUR,0.500,2028-05-09,NL,Utility,BBB+,100.125,7875000000,2025-10-31"),
            (3, "nl9khkg1k0c5,Grahul Capital,GRAH,EUR,0.500,2028-05-09,NL,Utility,BBB+,-1.5,7875000000,2025-10-31"),
            (4, "BEZ1MVI88MK6,Yansev Trust,YANS,EUR,6.000,2053-06-12,BE,Sovereign,BBB+, 113.390,1,2025-01-22"),
            (5, 'IE2EA1LIBE21,"Milo, Holdings",MILO,EUR,3.375,2030-08-02,IE,Supranational,BB+,128.161,3725000000,2025-12-28'),
            (6, "IE2EA1LIBE21,Milo,MILO,EUR,3.375,2030-08-02,IE"),
            (7, ""),
            (8, "XS0000000001,Issuer,TICK,EUR,1.0,2030-01-01,XS,Corp,A,n/a,1,2025-01-01"),
            (9, "XS0000000002,Issuer,TICK,EUR,1.0,2030-01-01,XS,Corp,A,99,1,2025-01-01"),
        ],
        "line_no long, line string",
    )
    got = sorted((r.line_no, r.isin, r.price) for r in load_instruments(lines).collect())
    assert got == [(2, "NL9KHKG1K0C5", 100.125), (9, "XS0000000002", 99.0)]


def test_exactly_one_object_and_exact_numbers(spark):
    # Made up: text around the object, and numbers that a double would change.
    body = '"instrumentId": "X", "entityId": 2, "side": "B", "id": "Q"'
    good = f'{{{body}, "traderId": 6917529027641081857.5, "qty": "0.99999999999999999999", "price": 1}}'
    texts = [good, good + "]", good + "] PING", good + "] [" + good, good.replace('"price": 1', '"price": "1e400"'), "]", good + "," + good]
    frame = spark.createDataFrame([(i, T0, t) for i, t in enumerate(texts)], "msg_offset long, received_at timestamp, value string")
    rows = classify_messages(frame).orderBy("msg_offset").collect()
    assert [r.reason for r in rows] == [None, "malformed", "malformed", "malformed", "bad_number", "malformed", "malformed"]
    assert rows[0].traderId == 6917529027641081857 and rows[0].quantity == 0


def test_every_feed_line_lands_in_one_place(spark):
    lines = spark.createDataFrame([(1, "] x"), (2, "\f"), (3, "{'TraderId': 5}"), (4, None)], "line_no long, line string")
    assert [r.status for r in classify_trade_lines(lines).orderBy("line_no").collect()] == ["rejected", "blank", "loaded", "blank"]


def test_ids_and_prices_end_with_their_line(spark):
    people = spark.createDataFrame([(1, "7,a,100\n"), (2, "7,a,100")], "line_no long, line string")
    assert [r.line_no for r in load_counterparties(people).collect()] == [2]
    bonds = spark.createDataFrame([(1, "X" + "," * 9 + "5\r"), (2, "X" + "," * 9 + "5")], "line_no long, line string")
    assert [r.line_no for r in load_instruments(bonds).collect()] == [2]
