from pyspark.sql import functions as F

from txnrisk.sources.ledger import coerce_transactions, ledger_rejects
from txnrisk.sources.messages import (encode_messages, parse_messages, parse_transaction_messages,
                                      route_dead_letters)

HEADER = ["line_no", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
          "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]


def _ledger(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in HEADER))


def test_ledger_conversion_rules(spark):
    good = ["1", "TRANSFER", "100.5", "C1", "10", "0", "C2", "0", "0", "0", "0"]
    rows = [
        (1, *good),
        (2, " 12 ", " transfer ", "1.5E+05", "C​1", "-1.0", "NaN", "", "INFINITY", "-Infinity", "", None),
        (3, "1.0", *good[1:]),
        (4, "1", "PAYMENT", "1,234.50", *good[3:]),
        (5, "1", "PAYMENT", "abc", *good[3:]),
        (6, "1", "PAYMENT", "", *good[3:]),
        (7, *good[:9], "x", "0"),
        (8, *good[:9], "1.0", "0"),
        (9, "3000000000", *good[1:]),
        (10, None, None, None, None, None, None, None, None, None, None, None),
        (11, "+7", *good[1:9], "yes", "0"),
        (12, "-3", "CASH_OUT", "  42  ", *good[3:9], " 1 ", "0"),
        (13, "1", "PAYMENT", "1", "C1", "inf", *good[5:]),
    ]
    raw = _ledger(spark, rows)
    ok = {r["line_no"]: r for r in coerce_transactions(raw).collect()}
    bad = {r["line_no"]: (r["field"], r["raw_value"]) for r in ledger_rejects(raw).collect()}
    assert set(ok) | set(bad) == set(range(1, 14)) and not set(ok) & set(bad)
    assert ok[2]["step"] == 12 and ok[2]["type"] == " transfer " and ok[2]["amount"] == 150000.0
    assert ok[2]["isFraud"] == 0 and ok[2]["isFlaggedFraud"] == 0 and ok[2]["nameDest"] == ""
    assert ok[2]["oldbalanceDest"] == float("inf") and ok[2]["newbalanceDest"] == float("-inf")
    assert ok[12]["step"] == -3 and ok[12]["amount"] == 42.0 and ok[12]["isFraud"] == 1
    assert bad[3] == ("step", "1.0")
    assert bad[4] == ("amount", "1,234.50")
    assert bad[5] == ("amount", "abc")
    assert bad[6] == ("amount", "")
    assert bad[7] == ("isFraud", "x")
    assert bad[8] == ("isFraud", "1.0")
    assert bad[9] == ("step", "3000000000")
    assert bad[10] == ("step", None)
    assert bad[11] == ("isFraud", "yes")
    assert bad[13] == ("oldbalanceOrg", "inf")


PAYLOADS = [
    ('{"step":1}', True), ('{"step":1,"amount":"abc"}', True), ('{"step":1,"amount":"12.5"}', True),
    ('{"step":1,"amount":NaN}', True), ('{"step":1,"type":7,"x":1}', True), ("{'step':1}", True),
    ('{"type":"A"}', False), ('{"step":null}', False), ('{"Step":1}', False), ('{"step":"1"}', False),
    ('{"step":1.5}', False), ('{"step":3000000000}', False), ("not json", False),
    ('{"step":1,"type":', False), ('[{"step":1}]', False), ("", False), (None, False),
]


def test_message_routing_partitions_input(spark):
    rows = [(i, None if p is None else bytearray(p.encode())) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "msg_id bigint, msg_value binary").withColumn("record_ts", F.current_timestamp())
    valid = {r["msg_id"]: r for r in parse_transaction_messages(df).collect()}
    dead = {r["msg_id"]: r["value"] for r in route_dead_letters(df).collect()}
    for i, (payload, usable) in enumerate(PAYLOADS):
        assert (i in valid) == usable, payload
        assert (i in dead) == (not usable), payload
    assert valid[1]["amount"] is None and valid[2]["amount"] is None
    assert valid[4]["type"] == "7"
    assert dead[16] is None and dead[12] == "not json"


def test_text_after_the_object_makes_a_dead_letter(spark):
    payloads = ['{"step":1}', '{"step":1} garbage', '{"step":1}{"step":2}', '{"step":1},{"step":2}', '[{"step":1}]', "", ' {"step":2}\n']
    df = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "msg_id bigint, msg_value binary")
    df = df.withColumn("record_ts", F.current_timestamp())
    assert sorted(r["msg_id"] for r in parse_transaction_messages(df).collect()) == [0, 6]
    assert sorted(r["msg_id"] for r in route_dead_letters(df).collect()) == [1, 2, 3, 4, 5]


def test_publish_then_parse_round_trips(spark):
    rows = [(1, 5, "TRANSFER", float("nan"), "C1", 1e7, 0.0, "C2", None, -0.0, 1, 0),
            (2, -1, None, 0.1, None, 1.5e-7, 123456789.123, "", 2.0, 3.0, 0, None)]
    typed = spark.createDataFrame(rows, "line_no bigint, step int, type string, amount double, nameOrig string, "
                                  "oldbalanceOrg double, newbalanceOrig double, nameDest string, "
                                  "oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int")
    published = encode_messages(typed)
    values = {r["line_no"]: r["msg_value"] for r in published.collect()}
    assert '"amount":NaN,' in values[1]
    back = parse_messages(published.withColumn("msg_value", F.col("msg_value").cast("binary")))
    back = back.select("line_no", "_record.*")
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_line_numbers_follow_file_order(spark, tmp_path):
    from txnrisk.sources.ledger import read_transactions_csv

    header = ",".join(HEADER[1:])
    (tmp_path / "a.csv").write_text(header + "\n1,A\n2,B\n")
    (tmp_path / "b.csv").write_text(header + "\n" + "".join(f"{i},C\n" for i in range(3, 400)))
    steps = [int(r["step"]) for r in read_transactions_csv(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert steps == list(range(1, 400))


def test_only_one_complete_object_is_a_record(spark):
    """Payloads made up to close the record early or to go on after it."""
    bad = ['{"step":1}] junk', '{"step":1}],[{"step":2}', '{"step":1},{"step":2}', '[{"step":1}]', '{"step":1} x', '{"step":1}}',
           '{"step":1},{"type":"x"}] j', '{"step":1', "", None]
    good = ['{"step":1}', ' {"step":1}\n', "{'step':1}"]
    rows = spark.createDataFrame([(i, None if t is None else t.encode()) for i, t in enumerate(bad + good)], "msg_id long, msg_value binary")
    from txnrisk.sources.messages import parse_messages, usable

    parsed = parse_messages(rows)
    found = {r["msg_id"] for r in parsed.where(usable(parsed)).collect()}
    assert found == set(range(len(bad), len(bad + good)))


def test_a_repeated_field_name_is_still_one_object(spark):
    from txnrisk.operators.service import validate_requests

    rest = ', "type": "a", "nameOrig": "b", "oldbalanceOrg": 1, "newbalanceOrig": 1, "nameDest": "c", "oldbalanceDest": 1, "newbalanceDest": 1'
    bodies = ['{"step": 1, "amount": "abc", "amount": 2' + rest + "}", '{"step": 1, "amount": 2, "amount": "abc"' + rest + "}", "[]"]
    calls = spark.createDataFrame(list(enumerate(bodies)), "call_id long, body string")
    found = {r["call_id"]: r["violations"] for r in validate_requests(calls).collect()}
    assert found == {0: [], 1: ["amount"], 2: ["body"]}
