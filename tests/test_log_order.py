"""Order of the records in published and repartitioned logs."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from ledgerflow.plans.upkeep import keyed_records
from ledgerflow.sources.logs import key_partition, ordered_partitioned_write
from ledgerflow.sources.tables import read_table


def test_each_payer_is_numbered_in_the_order_of_its_payments(spark, sf0001):
    payments = read_table(spark, sf0001, "payment_requests")
    first = {}
    for r in payments.orderBy("log_offset").collect():
        first.setdefault((r.source, r.seq), r)
    by_payer = {}
    for r in sorted(first.values(), key=lambda r: (r.ts, r.source, r.seq)):
        if r.from_account is not None:
            by_payer.setdefault(r.from_account, []).append((r.source, r.seq))
    want = {(*record, payer): n for payer, records in by_payer.items() for n, record in enumerate(records, 1)}
    got = keyed_records(payments).collect()
    assert len(got) == len(want) and {(r.source, r.seq, r.key): r.key_seq for r in got} == want
    assert len({(r.key, r.log_partition) for r in got}) == len(by_payer)


def test_files_of_a_partition_hold_its_records_in_log_order(spark, sf0001, tmp_path):
    payments = read_table(spark, sf0001, "payment_requests").withColumn("part", key_partition("account", 5))
    ordered_partitioned_write(payments, f"{tmp_path}/log", "part", ["log_offset"])
    written = 0
    for folder in glob.glob(f"{tmp_path}/log/part=*"):
        offsets = [offset for file in sorted(glob.glob(f"{folder}/*.parquet"))
                   for offset in pq.ParquetFile(file).read(columns=["log_offset"]).column(0).to_pylist()]
        assert offsets == sorted(offsets)
        written += len(offsets)
    assert written == payments.count()
