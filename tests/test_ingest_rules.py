"""Hand-written records with fixed results, and streams over folders. All records here are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerflow.operators.sketches import approx_distinct_small
from ledgerflow.schemas import PAYMENT_REQUESTS
from ledgerflow.sources.ingest import decode_records, parse_dog_lines
from ledgerflow.streaming.jobs import debits_of_batch, read_debit_log, read_quarantine, stream_scan, write_through
from ledgerflow.streaming.sources import batch_sink, stream_table

PAYMENT = '{"fromAccount":"A","toAccount":"B","reference":"#1","description":"x","amount":5}'


@pytest.mark.parametrize("number, good", [
    ("1234567890123456789", True), ("9223372036854775807", True), ("-9223372036854775808", True),
    ("9223372036854775808", False), ("12345678901234567890123", False), ("1.5", False), ("", False)])
def test_csv_ids_cover_64_bits(spark, number, good):
    line = spark.createDataFrame([(1, "dogs", f"{number},Rex,Lab,2024-04-01 10:00:00")], "log_offset long, topic string, value string")
    row = parse_dog_lines(line).first()
    assert (row.good, row.id) == (good, int(number) if good else None)


@pytest.mark.parametrize("value, reason", [
    (PAYMENT, None), (PAYMENT + "\n", None), ("\t" + PAYMENT + "  ", None),
    (PAYMENT + PAYMENT, "bad_json"), (PAYMENT + "," + PAYMENT, "bad_json"), (PAYMENT + " junk}", "bad_json"),
    (PAYMENT + ',"v":{}', "bad_json"), (PAYMENT[:-3], "bad_json"), ("[" + PAYMENT + "]", "bad_json"), (None, "null_value")])
def test_only_one_whole_json_object_is_valid(spark, value, reason):
    raw = spark.createDataFrame([(1, "payments-inflight", '{"fromAccount":"A"}', value)],
                                "log_offset long, topic string, key string, value string")
    assert decode_records(raw).first().reason == reason


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/payment_requests.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/payment_requests.parquet")
    assert stream_scan(spark, str(tmp_path)).exceptAll(table).count() == 0
    assert stream_scan(spark, str(tmp_path)).count() == table.count()
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "dogs")


def test_valid_retry_does_not_replace_an_invalid_first_landing(spark, tmp_path):
    def landing(offset, recipient):
        values = {"log_offset": offset, "source": "s", "seq": 1, "account": "A", "to_account": recipient, "amount": 5}
        return spark.createDataFrame([tuple(values.get(name) for name in PAYMENT_REQUESTS.fieldNames())], PAYMENT_REQUESTS)

    sink = batch_sink(f"{tmp_path}/log", "w", debits_of_batch)
    sink(landing(1, None), 0)
    sink(landing(2, "B"), 1)
    assert read_debit_log(spark, f"{tmp_path}/log").count() == 0
    assert [r.log_offset for r in read_quarantine(spark, f"{tmp_path}/log").collect()] == [1]


def test_write_through_on_odd_rows(spark, odd):
    table = spark.read.parquet(f"{odd}/payment_requests.parquet").toPandas()
    first = table.sort_values("log_offset").drop_duplicates(["source", "seq"])
    assert write_through(spark, odd).count() == len(first.dropna(subset=["account", "to_account", "amount"]))


def test_small_sketch_is_exact_for_few_values(spark):
    assert spark.range(20).selectExpr("cast(id % 7 as string) v").agg(approx_distinct_small("v")).first()[0] == 7
