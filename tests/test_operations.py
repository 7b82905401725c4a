import datetime as dt

from pyspark.sql import functions as F

from txnrisk.operators import landing, monitoring, reports, service, windows

T0 = dt.datetime(2026, 4, 1, 10, 0)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_sender_profile(spark):
    rows = [("C1", 10.0, 0.9, True, _at(1)), ("C1", float("nan"), 0.95, True, _at(5)), ("C1", 7.0, 0.1, False, _at(9)),
            ("c1", 5.0, 0.2, None, _at(2)), (None, None, 0.8, True, _at(3)), ("", 1.0, None, False, _at(4))]
    df = spark.createDataFrame(rows, "nameOrig string, amount double, fraud_probability double, fraud_flag boolean, record_ts timestamp")
    got = {r[0]: tuple(r)[1:] for r in reports.sender_profile(df).collect()}
    assert got == {"C1": (3, 2, 10.0, 0.95, _at(5)), "c1": (1, 0, 0.0, 0.2, None), None: (1, 1, 0.0, 0.8, _at(3)),
                   "": (1, 0, 0.0, None, None)}


def test_topic_losses(spark):
    df = spark.createDataFrame([(0, 3), (0, 4), (0, 4), (0, 9), (1, 7)], "topic_part int, topic_offset bigint")
    assert sorted(map(tuple, landing.topic_losses(df).collect())) == [(0, 3, 9, 3, 4, 1), (1, 7, 7, 1, 0, 0)]


def test_health_timeline(spark):
    deliveries = spark.createDataFrame([(_at(1), None), (_at(2), "timed out"), (_at(70), None)], "produced_at timestamp, error string")
    calls = spark.createDataFrame([(_at(3), 200), (_at(4), 503)], "received_at timestamp, status int")
    # The second report of batch 1 replaces the first, also in its hour.
    events = spark.createDataFrame(
        [(1, "scored_sink", "a", 1, _at(5), 10, 1.0, 1.0, 40), (2, "scored_sink", "b", 1, _at(65), 12, 1.0, 1.0, 50),
         (3, "window_metrics", "a", 1, _at(66), 99, 1.0, 1.0, 70),
         # An hour with nothing but a replaced report still has a row.
         (4, "window_metrics", "a", 2, _at(190), 5, 1.0, 1.0, 90), (5, "window_metrics", "b", 2, _at(250), 5, 1.0, 1.0, 60)],
        "event_id bigint, query_name string, run_id string, batch_id bigint, ts timestamp, num_input_rows bigint, "
        "input_rows_per_second double, processed_rows_per_second double, batch_duration_ms bigint")
    logs = spark.createDataFrame([(1, _at(130), "An Error"), (1, _at(130), "An Error"), (2, _at(131), "fine")],
                                 "log_id bigint, ts timestamp, message string")
    got = sorted(map(tuple, monitoring.health_timeline(deliveries, calls, events, logs).collect()))
    assert got == [(_at(0), 1, 1, 2, 1, 0, None, 0), (_at(60), 1, 0, 0, 0, 12, 70, 0), (_at(120), 0, 0, 0, 0, 0, None, 1),
                   (_at(180), 0, 0, 0, 0, 0, None, 0), (_at(240), 0, 0, 0, 0, 0, 60, 0)]


def _request(**changes):
    import json

    body = {"step": 1, "type": "TRANSFER", "amount": 5.0, "nameOrig": "C1", "oldbalanceOrg": 5.0, "newbalanceOrig": 0,
            "nameDest": "C2", "oldbalanceDest": "1.5", "newbalanceDest": 0.0}
    return json.dumps({**body, **changes})


def test_integers_of_any_size_are_valid_requests(spark, fixed_model):
    steps = [3000000000, -2147483648, "42", 7.0, 7.5, "7.5", None, True, 10**25]
    calls = spark.createDataFrame([(i, _request(step=s)) for i, s in enumerate(steps)], "call_id bigint, body string")
    got = {r["call_id"]: r["violations"] for r in service.validate_requests(calls).collect()}
    assert [got[i] for i in range(len(steps))] == [[], [], [], [], ["step"], ["step"], ["step"], ["step"], []]
    scored = {r["call_id"]: r for r in service.predict(service.valid_requests(calls), fixed_model).collect()}
    assert set(scored) == {0, 1, 2, 3, 8} and all(0 < r["fraud_probability"] < 1 for r in scored.values())
    assert {r["model_version"] for r in scored.values()} == {"7"}


def test_coding_skew(spark, fixed_model):
    calls = spark.createDataFrame([(1, _request()), (2, _request(type="DEBIT"))], "call_id bigint, body string")
    requests = service.valid_requests(calls)
    same = service.coding_skew(requests, fixed_model).first()
    assert (same["requests"], same["miscoded"], same["flags_changed"], same["mean_abs_difference"]) == (2, 0, 0, 0.0)
    assert service.coding_skew(requests, fixed_model, ("TRANSFER", "PAYMENT", "CASH_OUT", "DEBIT")).first()["miscoded"] == 1


def test_containers_last_lines_count_copies_once(spark):
    rows = [(i, _at(i), ("a",), "ok") for i in range(5)] * 2 + [(9, _at(-5), ("a",), "Exception"), (10, _at(0), (None,), "error")]
    logs = spark.createDataFrame(rows, "log_id bigint, ts timestamp, container struct<name:string>, message string")
    assert [tuple(r) for r in monitoring.log_health(logs, 5).collect()] == [("a", 5, 0, False)]
    assert [tuple(r) for r in monitoring.log_health(logs, 6).collect()] == [("a", 6, 1, True)]


def test_dead_letters_with_a_misspelt_step_are_recovered(spark):
    from txnrisk.sources import messages as msg

    steps = ['"12"', '" +7 "', "12.0", '"12.0"', "12.5", "null", '"x"', "true", '"3000000000"', "3e9", '"-3"']
    payloads = [f'{{"step":{s},"type":"DEBIT","amount":1.5}}' for s in steps] + ['{"Step":1}', "no", None, '{"step":"1"} x']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_id bigint, value string")
    got = {r["msg_id"]: r for r in msg.recover_dead_letters(df).collect()}
    assert len(got) == len(payloads)
    assert {i: r["step"] for i, r in got.items() if r["recovered"]} == {0: 12, 1: 7, 2: 12, 10: -3}
    assert got[0]["amount"] == 1.5 and got[4]["amount"] is None and got[4]["type"] is None
    again = msg.encode_messages(msg.recover_dead_letters(df).where("recovered"), "msg_id").withColumn("record_ts", F.current_timestamp())
    assert msg.parse_transaction_messages(again).count() == 4


def test_window_gap(spark):
    window = "window struct<start:timestamp,end:timestamp>, type string, total_transactions bigint, fraud_count bigint, avg_fraud_score double, total_amount double"
    nan = float("nan")
    batch = [((_at(0), _at(5)), None, 3, 1, 0.5, 9.0), ((_at(0), _at(5)), "A", 1, 0, 0.1, nan), ((_at(5), _at(10)), "A", 2, 2, 0.9, None)]
    streamed = [((_at(0), _at(5)), None, 2, 1, 0.75, 8.0), ((_at(0), _at(5)), "A", 1, 0, 0.1, nan)]
    got = {(r["window"]["start"], r["type"]): tuple(r)[2:] for r in windows.window_gap(
        spark.createDataFrame(streamed, window), spark.createDataFrame(batch, window)).collect()}
    assert got == {(_at(0), None): (-1, 0, -1.0, 0.25), (_at(0), "A"): (0, 0, 0.0, 0.0), (_at(5), "A"): (-2, -2, 0.0, None)}
