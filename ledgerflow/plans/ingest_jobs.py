"""Ingest jobs: decode with quarantine, CSV loading, dog table merge, Avro datasets, incremental polls."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import is_exact, utc_ts
from ledgerflow.plans.ledger import unique_postings
from ledgerflow.schemas import DOGS
from ledgerflow.session import new_run_dir
from ledgerflow.sources import fs
from ledgerflow.sources.ingest import DOGS_TOPIC, decode_records, parse_dog_lines, upsert_by_key
from ledgerflow.sources.store import write_and_read, write_parquet
from ledgerflow.sources.tables import read_table


def decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode payment and transaction records; quarantine bad ones, append good ones to typed logs."""
    run_dir = new_run_dir(spark, "decode_quarantine")
    decoded = write_and_read(decode_records(read_table(spark, tables_dir, "raw_messages")), f"{run_dir}/decoded")
    write_parquet(decoded.where(~F.col("valid")).select("log_offset", "topic", "key", "value", "reason"),
                  f"{run_dir}/quarantine")
    good = decoded.where(F.col("valid"))
    write_parquet(good.where(F.col("topic") == "payments-inflight").select(
        "log_offset", "account", F.col("counterparty").alias("to_account"), "amount", "reference", "description"),
        f"{run_dir}/payments", mode="append")
    write_parquet(good.where(F.col("topic") == "transactions").select(
        "log_offset", "account", "amount", F.col("counterparty").alias("account_to_credit"), "reference",
        "description", "type"), f"{run_dir}/transactions", mode="append")
    return decoded.select("log_offset", "topic", "valid", "reason", "account", "amount", "counterparty", "type")


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load dogs CSV lines into a typed log; bad and null lines go to quarantine with their raw value."""
    run_dir = new_run_dir(spark, "csv_ingest")
    parsed = write_and_read(parse_dog_lines(read_table(spark, tables_dir, "raw_messages")), f"{run_dir}/parsed")
    write_parquet(parsed.where(~F.col("good")).select("log_offset", "value", "reason"), f"{run_dir}/quarantine")
    good = parsed.where(F.col("good")).select("log_offset", "id", "name", "breed", "ts")
    write_parquet(good, f"{run_dir}/dogs-log", mode="append")
    return good


def bad_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined raw records per topic and reason, with first and last offsets."""
    raw = read_table(spark, tables_dir, "raw_messages")
    json_bad = decode_records(raw).where(~F.col("valid")).select("topic", "reason", "log_offset")
    csv_bad = parse_dog_lines(raw).where(~F.col("good")).select(F.lit(DOGS_TOPIC).alias("topic"), "reason",
                                                                 "log_offset")
    return json_bad.unionByName(csv_bad).groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"))


def dog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the good CSV dog rows into the dogs table by id (latest log offset wins) and store it."""
    updates = parse_dog_lines(read_table(spark, tables_dir, "raw_messages")).where(F.col("good"))
    merged = upsert_by_key(read_table(spark, tables_dir, "dogs"), updates, "id", "log_offset")
    return write_and_read(merged.select(*DOGS.fieldNames()), f"{new_run_dir(spark, 'dog_upsert')}/dogs")


# ------------------------------------------------------------------ incremental relational polling

DEFAULT_CURSOR = ("2024-04-15 00:00:00", 20)
DEFAULT_UPPER = "2024-05-15 00:00:00"


def poll_incremental(table: DataFrame, cursor_ts: str, cursor_id: int, upper: str,
                     ts_col: str = "ts", id_col: str = "id") -> DataFrame:
    """Rows changed after the (timestamp, id) cursor and before ``upper``.

    The predicate is a plain filter, so on a JDBC table Spark pushes it into
    the database query, and on files into the scan.
    """
    t, ts, i = utc_ts(cursor_ts), F.col(ts_col), F.col(id_col)
    return table.where(((ts > t) | ((ts == t) & (i > F.lit(cursor_id)))) & (ts < utc_ts(upper)))


def jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               id_col: str = "id", lower: int | None = None, upper: int | None = None,
               partitions: int = 8) -> DataFrame:
    """A relational table as a DataFrame, read in ``partitions`` parallel id ranges when bounds are given."""
    props = dict(properties or {})
    if lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=id_col, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def next_cursor(polled: DataFrame, old: tuple, ts_col: str = "ts", id_col: str = "id") -> tuple:
    """Greatest (timestamp, id) among polled rows (one aggregate row), or the old cursor."""
    row = polled.agg(F.max(F.struct(F.col(ts_col).alias("ts"), F.col(id_col).alias("id"))).alias("m")).first()
    if row is None or row["m"] is None:
        return old
    return (row["m"]["ts"].astimezone(__import__("datetime").timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f"),
            int(row["m"]["id"]))


def poll_into_log(table: DataFrame, log_dir: str, cursor: tuple = DEFAULT_CURSOR,
                  upper: str = DEFAULT_UPPER) -> DataFrame:
    """One poll: append changed rows to the log, then persist the advanced cursor.

    The cursor stored in ``log_dir/_cursor`` (if any) overrides ``cursor``, so a
    repeated poll continues where the last one ended.
    """
    spark = table.sparkSession
    stored = fs.read_marker(spark, f"{log_dir}/_cursor")
    if stored:
        c = json.loads(stored)
        cursor = (c["ts"], c["id"])
    polled = poll_incremental(table, cursor[0], cursor[1], upper)
    batch_dir = f"{log_dir}/data/poll={__import__('uuid').uuid4().hex}"
    written = write_and_read(polled, batch_dir)
    new = next_cursor(written, cursor)
    fs.write_marker(spark, f"{log_dir}/_cursor", json.dumps({"ts": new[0], "id": new[1]}))
    return written


def jdbc_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll the dogs table with a (ts, id) cursor into the sql-dogs log and advance the cursor."""
    log_dir = f"{new_run_dir(spark, 'jdbc_incremental')}/sql-dogs"
    return poll_into_log(read_table(spark, tables_dir, "dogs"), log_dir)


# ------------------------------------------------------------------ Avro datasets

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name this Spark build accepts."""
    for name in AVRO_FORMATS:
        try:
            spark.read.format(name).schema("x int").load(f"{new_run_dir(spark, 'avro_probe')}-none")
        except Exception as exc:
            if "Failed to find data source" in str(exc) or "DATA_SOURCE_NOT_FOUND" in str(exc):
                continue
            return name
        return name
    raise RuntimeError("no Avro data source available")


def _avro_record(name: str, fields: list) -> str:
    return json.dumps({"type": "record", "name": name, "namespace": "ledgerflow", "fields": fields})


# Writer schema: deposits as first written, without a counterparty field.
DEPOSIT_WRITER_SCHEMA = _avro_record("Transaction", [
    {"name": "source", "type": "string"}, {"name": "seq", "type": "long"},
    {"name": "account", "type": "string"}, {"name": "amount", "type": "int"},
    {"name": "reference", "type": "string"}, {"name": "description", "type": ["null", "string"], "default": None},
    {"name": "type", "type": "string"}])

# Reader schema: the full transaction, whose accountToCredit is optional with default null.
TRANSACTION_READER_SCHEMA = _avro_record("Transaction", [
    {"name": "source", "type": "string"}, {"name": "seq", "type": "long"},
    {"name": "account", "type": "string"}, {"name": "amount", "type": "int"},
    {"name": "accountToCredit", "type": ["null", "string"], "default": None},
    {"name": "reference", "type": "string"}, {"name": "description", "type": ["null", "string"], "default": None},
    {"name": "type", "type": "string"}])


def avro_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write deposits under the old writer schema, read them back under the full transaction schema."""
    fmt = avro_format(spark)
    path = f"{new_run_dir(spark, 'avro_dataset')}/deposits"
    deposits = unique_postings(read_table(spark, tables_dir, "ledger_postings")).where(
        is_exact("type", "CREDIT") & F.col("account").isNotNull() & F.col("amount").isNotNull()).select(
        "source", "seq", "account", "amount", "reference", "description", "type")
    deposits.write.format(fmt).option("avroSchema", DEPOSIT_WRITER_SCHEMA).mode("error").save(path)
    back = spark.read.format(fmt).option("avroSchema", TRANSACTION_READER_SCHEMA).load(path)
    return back.select("source", "seq", "account", "amount", F.col("accountToCredit").alias("account_to_credit"),
                       "reference", "description", "type")


def record_versions(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct version of each dog, numbered by time, with the period in which it was valid.

    At equal times the relational row comes first, then changes by log_offset; a late change takes its place by time.
    """
    fields = ["id", "name", "breed", "ts"]
    rows = table.select(*fields, F.struct(F.lit(0).alias("origin"), F.lit(0).cast("long").alias("log_offset")).alias("place"))
    rows = rows.union(changes.select(*fields, F.struct(F.lit(1).alias("origin"), "log_offset")))
    by_time = Window.partitionBy("id").orderBy("ts", "place")
    return rows.groupBy(*fields).agg(F.min("place").alias("place")).select(
        "id", F.row_number().over(by_time).cast("long").alias("version_no"), "name", "breed",
        F.col("ts").alias("valid_from"), F.lead("ts").over(by_time).alias("valid_to"))


def dog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep all versions of the dogs table and of the changes sent as CSV, written as one history table."""
    changes = parse_dog_lines(read_table(spark, tables_dir, "raw_messages")).where("good")
    return write_and_read(record_versions(read_table(spark, tables_dir, "dogs"), changes),
                          f"{new_run_dir(spark, 'dog_history')}/history")


# SQL statements of the ingest results that SQL can state (DuckDB dialect).
JDBC_INCREMENTAL_SQL = """
SELECT id, name, breed, ts FROM dogs
WHERE (ts > TIMESTAMPTZ '2024-04-15 00:00:00+00' OR (ts = TIMESTAMPTZ '2024-04-15 00:00:00+00' AND id > 20))
  AND ts < TIMESTAMPTZ '2024-05-15 00:00:00+00'"""

AVRO_DATASET_SQL = """
SELECT source, seq, account, amount, CAST(NULL AS VARCHAR) AS account_to_credit, reference, description, type
FROM (SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS rn FROM ledger_postings)
WHERE rn = 1 AND type = 'CREDIT' AND account IS NOT NULL AND amount IS NOT NULL"""

# Decoding rules of decode_records, in SQL: reason is the first failed check.
DECODED_CTES = """
r AS (
  SELECT log_offset, topic, key, value,
         COALESCE(TRY(json_valid(key) AND json_type(key) = 'OBJECT'), false) AS k_ok,
         COALESCE(TRY(json_valid(value) AND json_type(value) = 'OBJECT'), false) AS v_ok
  FROM raw_messages WHERE topic IN ('payments-inflight', 'transactions')
), t AS (
  SELECT *,
    TRY(json_type(key, '$.fromAccount')) AS t_from,
    TRY(json_type(value, '$.fromAccount')) AS t_vfrom, TRY(json_type(value, '$.toAccount')) AS t_to,
    TRY(json_type(value, '$.reference')) AS t_ref, TRY(json_type(value, '$.description')) AS t_desc,
    TRY(json_type(value, '$.type')) AS t_type, TRY(json_type(value, '$.amount')) AS t_amount,
    TRY(json_type(value, '$.accountToCredit')) AS t_atc,
    TRY(CAST(json_extract(value, '$.amount') AS HUGEINT)) AS amount_raw
  FROM r
), c AS (
  SELECT *,
    CASE WHEN topic = 'payments-inflight'
         THEN COALESCE(t_vfrom, 'NULL') = 'NULL' OR COALESCE(t_to, 'NULL') = 'NULL'
              OR COALESCE(t_ref, 'NULL') = 'NULL' OR COALESCE(t_desc, 'NULL') = 'NULL'
              OR COALESCE(t_amount, 'NULL') = 'NULL' OR COALESCE(t_from, 'NULL') = 'NULL'
         ELSE COALESCE(t_ref, 'NULL') = 'NULL' OR COALESCE(t_desc, 'NULL') = 'NULL'
              OR COALESCE(t_type, 'NULL') = 'NULL' OR COALESCE(t_amount, 'NULL') = 'NULL'
              OR COALESCE(t_from, 'NULL') = 'NULL' END AS missing,
    (t_amount NOT IN ('BIGINT', 'UBIGINT') OR amount_raw NOT BETWEEN -2147483648 AND 2147483647
     OR t_from <> 'VARCHAR' OR t_ref <> 'VARCHAR' OR t_desc <> 'VARCHAR'
     OR (topic = 'payments-inflight' AND (t_vfrom <> 'VARCHAR' OR t_to <> 'VARCHAR'))
     OR (topic = 'transactions' AND (t_type <> 'VARCHAR' OR COALESCE(t_atc, 'NULL') NOT IN ('NULL', 'VARCHAR'))))
      AS bad
  FROM t
), decoded AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value' WHEN key IS NULL THEN 'null_key'
         WHEN NOT k_ok OR NOT v_ok THEN 'bad_json' WHEN missing THEN 'missing_field' WHEN bad THEN 'bad_type'
         WHEN topic = 'transactions' AND json_extract_string(value, '$.type') = 'DEBIT'
              AND COALESCE(t_atc, 'NULL') = 'NULL' THEN 'no_recipient' END AS reason
  FROM c
)"""

DECODE_QUARANTINE_SQL = "WITH " + DECODED_CTES + """
SELECT log_offset, topic, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN json_extract_string(key, '$.fromAccount') END AS account,
       CASE WHEN reason IS NULL THEN CAST(amount_raw AS INTEGER) END AS amount,
       CASE WHEN reason IS NULL THEN CASE WHEN topic = 'payments-inflight'
            THEN json_extract_string(value, '$.toAccount') ELSE json_extract_string(value, '$.accountToCredit') END
       END AS counterparty,
       CASE WHEN reason IS NULL AND topic = 'transactions' THEN json_extract_string(value, '$.type') END AS type
FROM decoded"""

# CSV rules of parse_dog_lines, in SQL.
DOG_LINES_CTES = """
lines AS (
  SELECT log_offset, value,
         '^("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*),("[^"]*"|[^,"]*)$' AS pat
  FROM raw_messages WHERE topic = 'dogs'
), g AS (
  SELECT log_offset, value, COALESCE(regexp_matches(value, pat), false) AS shaped,
         regexp_replace(regexp_extract(value, pat, 1), '^"(.*)"$', '\\1') AS id_t,
         regexp_replace(regexp_extract(value, pat, 2), '^"(.*)"$', '\\1') AS name,
         regexp_replace(regexp_extract(value, pat, 3), '^"(.*)"$', '\\1') AS breed,
         regexp_replace(regexp_extract(value, pat, 4), '^"(.*)"$', '\\1') AS ts_t
  FROM lines
), dog_lines AS (
  SELECT *, COALESCE(shaped AND regexp_matches(id_t, '^-?[0-9]+$') AND TRY_CAST(id_t AS BIGINT) IS NOT NULL AND length(name) > 0 AND length(breed) > 0
                     AND regexp_matches(ts_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                     AND try_strptime(ts_t, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS good
  FROM g
)"""

CSV_INGEST_SQL = "WITH " + DOG_LINES_CTES + """
SELECT log_offset, CAST(id_t AS BIGINT) AS id, name, breed,
       timezone('UTC', strptime(ts_t, '%Y-%m-%d %H:%M:%S')) AS ts
FROM dog_lines WHERE good"""

DOG_UPSERT_SQL = "WITH " + DOG_LINES_CTES + """, updates AS (
  SELECT CAST(id_t AS BIGINT) AS id, name, breed, timezone('UTC', strptime(ts_t, '%Y-%m-%d %H:%M:%S')) AS ts,
         1 AS src, log_offset FROM dog_lines WHERE good
), merged AS (
  SELECT id, name, breed, ts, 0 AS src, CAST(NULL AS BIGINT) AS log_offset FROM dogs
  UNION ALL SELECT * FROM updates
)
SELECT id, name, breed, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, log_offset DESC NULLS LAST) AS rn FROM merged
) WHERE rn = 1"""

DOG_HISTORY_SQL = "WITH " + DOG_LINES_CTES + """, versions AS (
  SELECT id, name, breed, ts, min(place) AS place FROM (
    SELECT id, name, breed, ts, -1 AS place FROM dogs
    UNION ALL
    SELECT CAST(id_t AS BIGINT), name, breed, timezone('UTC', strptime(ts_t, '%Y-%m-%d %H:%M:%S')), log_offset
    FROM dog_lines WHERE good) GROUP BY ALL
)
SELECT id, row_number() OVER w AS version_no, name, breed, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY id ORDER BY ts, place)"""

BAD_RECORD_SUMMARY_SQL = "WITH " + DECODED_CTES + ", " + DOG_LINES_CTES + """, bad AS (
  SELECT topic, reason, log_offset FROM decoded WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'dogs', CASE WHEN value IS NULL THEN 'null_value' ELSE 'bad_csv' END, log_offset FROM dog_lines WHERE NOT good
)
SELECT topic, reason, COUNT(*) AS n_records, MIN(log_offset) AS first_offset, MAX(log_offset) AS last_offset
FROM bad GROUP BY topic, reason"""
