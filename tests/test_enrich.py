"""Reply parsing, cache choice, lookup join, batching and failed batches on canned replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from furrow.operators import enrich

REPLY_SCHEMA = "reply_id long, request_set string, batch_no int, attempt int, http_status int, received_at timestamp, body string"
T0 = dt.datetime(2020, 1, 1, 10, 0)
T1 = dt.datetime(2020, 1, 2, 10, 0)

# Reply bodies below are made up for the test, in the service's reply layout.
GOOD_BODY = "\n".join([
    '"A0_1","1 MAIN ST, TOWN, IA, 50001","Match","Exact","1 MAIN ST, TOWN, IA, 50001","-93.5,41.25","1","L","19","153","0201.01","1000"',
    '"A0_2","2 ELM ST, TOWN, IA, 50001","No_Match"',
    '"A0_3","3 ""OAK"" ST, TOWN, IA, 50001","Tie"',
    '"A0_4","4 PINE ST, TOWN, IA, 50001","Match","Non_Exact","4 PINE ST","bad,41.0","2","R","","","",""',
    '   ',
    '"A0_5","5 ASH ST, TOWN, IA, 50001","Weird"',
])
LATER_BODY = '"A0_9","2 ELM ST, TOWN, IA, 50001","Match","Exact","2 ELM ST","-93.0,41.0","3","L","19","153","020102","1"'


def replies(spark):
    rows = [
        (1, "payments", 1, 1, 503, T0, ""),
        (2, "payments", 1, 2, 200, T0, GOOD_BODY),
        (3, "payments", 2, 1, 200, T1, LATER_BODY),
        (4, "payments", 3, 1, 200, T0, "   \n"),
        (5, "payments", 3, 2, 502, T1, "<html>down</html>"),
        (6, "payments", 4, 1, 0, T0, None),
    ]
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_reply_parse(spark):
    parsed = {r.request_id: r for r in enrich.reply_parse(replies(spark)).collect()}
    assert set(parsed) == {"A0_1", "A0_2", "A0_3", "A0_4", "A0_9"}
    a1 = parsed["A0_1"]
    assert (a1.geocode_status, a1.longitude, a1.latitude, a1.census_tract) == ("matched", -93.5, 41.25, "19153020101")
    assert parsed["A0_3"].input_address == '3 "OAK" ST, TOWN, IA, 50001'
    assert parsed["A0_2"].geocode_status == "no_match" and parsed["A0_2"].census_tract is None
    a4 = parsed["A0_4"]
    assert (a4.longitude, a4.latitude, a4.census_tract) == (None, 41.0, "00000000000")


def test_latest_answer_wins_and_failed_batches(spark):
    parsed = enrich.reply_parse(replies(spark))
    latest = {r.input_address: r for r in enrich.latest_answers(parsed, "payments").collect()}
    assert latest["2 ELM ST, TOWN, IA, 50001"].match_status == "Match"
    failed = [tuple(r) for r in enrich.batch_failures(replies(spark)).orderBy("batch_no").collect()]
    assert failed == [("payments", 3, 2, 502, "batch_request_failed"), ("payments", 4, 1, 0, "batch_request_failed")]


def test_lookup_cache_latest_row_and_payload_tie(spark):
    schema = ("address_geocode_key string, geocode_status string, geocode_match_type string, census_matched_address string, "
              "address_latitude double, address_longitude double, census_tract string, cached_at timestamp")
    rows = [
        ("K1", "no_match", None, None, None, None, None, T0),
        ("K1", "matched", "Exact", "K1", 41.0, -93.0, "19153020101", T1),
        ("K2", "matched", "Exact", "K2", 41.0, -93.0, None, T0),
        ("K2", "matched", "Exact", "K2", 41.0, -93.0, "19153020102", T0),
        ("K3", "matched", "Exact", "K3", 40.0, -90.0, "19153020103", T0),
        ("K3", "matched", "Exact", "K3", 40.0, -90.0, "19153020103", T0),
        ("K4", "failed", None, None, None, None, None, T0),
        ("K5", "no_match", None, None, None, None, None, T0),
        ("K5", "matched", None, None, None, None, None, T0),
    ]
    cache = {r.address_geocode_key: r for r in enrich.lookup_cache(spark.createDataFrame(rows, schema)).collect()}
    assert set(cache) == {"K1", "K2", "K3", "K5"}
    assert cache["K5"].geocode_status == "matched"
    assert cache["K1"].geocode_status == "matched"
    assert cache["K2"].census_tract == "19153020102"
    assert enrich.lookup_cache(spark.createDataFrame(rows, schema), refresh=True).count() == 0
    located = enrich.lookup_cache(spark.createDataFrame(rows, schema), require_coordinates=True)
    assert sorted(r.address_geocode_key for r in located.collect()) == ["K1", "K2", "K3"]
    retry = enrich.lookup_cache(spark.createDataFrame(rows[:1], schema), keep_statuses=("matched",))
    assert retry.count() == 0


def test_attach_lookup_statuses_and_row_count(spark):
    payments = spark.createDataFrame(
        [(1, "K1", "PO BOX 1"), (2, "K2", "2 ELM ST"), (3, None, None), (4, "K1", "1 MAIN ST"), (5, "K9", "P.O. BOX 9")],
        "source_row long, address_geocode_key string, address_street string",
    )
    lookup = spark.createDataFrame(
        [("K1", "matched", "Exact", "K1", 41.0, -93.0, "19153020101"),
         ("K2", "no_match", "Exact", "K2", 40.0, -90.0, "19153020102")],
        "address_geocode_key string, geocode_status string, geocode_match_type string, census_matched_address string, "
        "address_latitude double, address_longitude double, census_tract string",
    )
    out = {r.source_row: r for r in enrich.attach_lookup(payments, lookup).collect()}
    assert len(out) == 5
    assert [out[i].geocode_status for i in range(1, 6)] == ["matched", "no_match", "invalid_address", "matched", "no_match"]
    assert out[2].census_tract is None and out[2].address_latitude is None
    assert [out[i].is_po_box for i in range(1, 6)] == [True, False, False, False, True]


def test_batches_and_request_lines(spark):
    pending = spark.createDataFrame(
        [(f"ADDR_{i}", i, f'{i} "A" ST', "TOWN", "IA", None if i == 3 else "50001") for i in (1, 3, 4, 7, 9)],
        "address_id string, address_ordinal long, address_street string, address_city string, address_state string, address_zip5 string",
    )
    assigned = enrich.batch_assign(pending, size=2)
    plan = [tuple(r) for r in enrich.batch_plan(assigned).orderBy("batch_no").collect()]
    assert plan == [(1, 2, 1, 3), (2, 2, 4, 7), (3, 1, 9, 9)]
    lines = {r.address_id: r.request_line for r in enrich.request_lines(assigned).collect()}
    assert lines["ADDR_3"] == '"ADDR_3","3 ""A"" ST","TOWN","IA",""'


def test_unique_addresses_first_spelling_and_ordinals(spark):
    rows = [(5, "K2", "2 elm st", "TOWN", "IA", "50001"), (2, "K1", "1 Main St", "TOWN", "IA", "50001"),
            (9, "K1", "1 MAIN ST", "TOWN", "IA", "50001"), (7, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "source_row long, address_geocode_key string, address_street string, "
                                     "address_city string, address_state string, address_zip5 string")
    out = [(r.address_id, r.address_geocode_key, r.address_street, r.n_rows)
           for r in enrich.unique_addresses(df).orderBy("address_ordinal").collect()]
    assert out == [("ADDR_1", "K1", "1 Main St", 2), ("ADDR_2", "K2", "2 elm st", 1)]


def test_replies_of_one_file_are_parsed_by_all_cores(spark):
    rows = [(i, "payments", 200, f'"{i}","1 OAK ST, TOWN, WI, 50000","No_Match"', None) for i in range(400)]
    replies = spark.createDataFrame(rows, "reply_id long, request_set string, http_status int, body string, received_at timestamp").coalesce(1)
    per_task = enrich.reply_parse(replies).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 400
    assert max(r["count"] for r in per_task) < 200


def test_usable_replies_start_with_text_other_than_markup(spark):
    bodies = {"a": True, "  \n a <": True, "<html>": False, "\n <html>": False, " 　\n": False, "": False, None: False}
    replies = spark.createDataFrame([(200, b, ok) for b, ok in bodies.items()], "http_status int, body string, ok boolean")
    assert replies.where(enrich.successful_replies(replies).eqNullSafe(F.col("ok"))).count() == len(bodies)


def test_each_reply_line_is_read_once(spark):
    latest = enrich.latest_answers(enrich.reply_parse(replies(spark)), "payments")
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
