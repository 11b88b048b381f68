"""Fields found in raw records, on texts made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerflow.plans.schema_drift import field_usage

NOON = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)


def usage(spark, *texts, topic="transactions"):
    rows = [(topic, NOON + dt.timedelta(minutes=i), text) for i, text in enumerate(texts)]
    found = field_usage(spark.createDataFrame(rows, "topic string, ts timestamp, value string"))
    return {(r.field, r.json_type): (r.n_records, r.declared) for r in found.collect()}


def test_types_are_taken_as_written(spark):
    assert usage(spark, '{"amount":"12","type":"x"}', '{"amount":1e3," amount":true,"Type":[1],"accountToCredit":null}',
                 '{"amount":123456789012345678901234567890,"type":{"a":1}}') == {
        ("amount", "string"): (1, False), ("amount", "number"): (2, True), (" amount", "boolean"): (1, False),
        ("type", "string"): (1, True), ("type", "object"): (1, False), ("Type", "array"): (1, False),
        ("accountToCredit", "null"): (1, True)}


def test_the_last_value_of_a_repeated_name_counts(spark):
    assert usage(spark, '{"amount":1,"type":"a","amount":"x"}') == {("amount", "string"): (1, False), ("type", "string"): (1, True)}


def test_texts_that_are_not_one_complete_object_are_left_out(spark):
    assert usage(spark, '{"a":1} x', '{"a":1},{"b":2}', '{"a":1}], [2', '{"a":1}, "w":{"b":2}', '{"a":1', "null", "[1]", "",
                 None, "{'a':1}", '{"a":NaN}', "{}") == {}
    assert usage(spark, '{"a":1}', topic="dogs") == {}
