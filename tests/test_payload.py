"""Validation of raw payloads: reasons, types and delete handling.

All payloads here are made up for the tests, including the deliberately
broken ones.
"""

import json
import re

from pyspark.sql import functions as F

from basketflow.functions.payload import CLICK_PAYLOAD, PRODUCT_PAYLOAD, decode
from records import T0, click, envelope, iso


def reasons(spark, spec, values):
    rows = decode(envelope(spark, values), spec).orderBy("record_offset").collect()
    return [r["reason"] for r in rows], rows


def test_click_reasons(spark):
    good = click(1, 7, T0)
    values = [
        good,
        None,                                   # null value
        b"",                                    # zero bytes
        b"  \n\t ",                             # white space only
        b"\xff\xfe{}",                          # not UTF-8
        good[:30],                              # truncated JSON
        b"[1, 2]",                              # JSON but not an object
        b"null",
        json.dumps({"event_id": "1", "event_time": iso(T0), "user_id": 7, "action": "view"}).encode(),
        json.dumps({"event_id": 1, "event_time": iso(T0), "user_id": 7, "action": 5}).encode(),
        json.dumps({"event_id": 1.5, "event_time": iso(T0), "user_id": 7, "action": "view"}).encode(),
        json.dumps({"event_id": 1, "event_time": "2026-03-02 10:00:00", "user_id": 7,
                    "action": "view"}).encode(),
        json.dumps({"event_id": 1, "event_time": iso(T0), "action": "view"}).encode(),
        json.dumps({"event_id": 1, "event_time": iso(T0), "user_id": None, "action": "view"}).encode(),
        good + b" trailing",
        json.dumps({"event_id": 2, "event_time": "2026-03-02T11:00:00+01:00", "user_id": 7,
                    "action": " View ", "extra": {"a": 1}}).encode(),
    ]
    got, rows = reasons(spark, CLICK_PAYLOAD, values)
    assert got == [None, "empty", "empty", "empty", "malformed", "malformed", "malformed",
                   "malformed", "malformed", "malformed", "malformed", "malformed",
                   "missing_field", "missing_field", "malformed", None]
    assert rows[0]["event_id"] == 1 and rows[0]["product_id"] == 10
    assert rows[-1]["event_time"].replace(tzinfo=None) == T0.replace(tzinfo=None)
    assert rows[-1]["action"] == " View "
    assert all(r["event_id"] is None for r in rows[1:-1])


def test_product_delete_nulls_other_fields(spark):
    upsert = json.dumps({"product_id": 5, "version": 1, "change_time": iso(T0), "op": "upsert",
                         "category": "toys", "price_cents": 100, "in_stock": True,
                         "attrs": {"color": "red", "size": None}}).encode()
    delete = json.dumps({"product_id": 5, "version": 2, "change_time": iso(T0), "op": "delete",
                         "category": "toys"}).encode()
    bad_op = json.dumps({"product_id": 5, "version": 3, "change_time": iso(T0),
                         "op": "Upsert"}).encode()
    no_op = json.dumps({"product_id": 5, "version": 4, "change_time": iso(T0)}).encode()
    wrong_bool = json.dumps({"product_id": 5, "version": 5, "change_time": iso(T0), "op": "upsert",
                             "in_stock": "yes"}).encode()
    got, rows = reasons(spark, PRODUCT_PAYLOAD, [upsert, delete, bad_op, no_op, wrong_bool])
    assert got == [None, None, "malformed", "missing_field", "malformed"]
    assert rows[0]["attrs"]["color"] == "red" and rows[0]["category"] == "toys"
    assert rows[1]["op"] == "delete" and rows[1]["category"] is None and rows[1]["attrs"] is None


def test_decode_keeps_every_record(spark):
    values = [click(i, 1, T0) for i in range(5)] + [None, b"{"]
    out = decode(envelope(spark, values), CLICK_PAYLOAD)
    assert out.count() == len(values)
    assert out.filter(F.col("reason").isNull()).count() == 5


def test_an_object_is_taken_apart_once(spark, capsys):
    decode(envelope(spark, [click(1, 7, T0)]), CLICK_PAYLOAD).explain("extended")
    analysed = capsys.readouterr().out.split("== Optimized")[0].split("== Analyzed")[1]
    assert len(re.findall(r"try_variant_get\(_json", analysed)) == 1
