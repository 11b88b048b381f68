"""Which fields raw records really carry, so that schema changes are noticed without a registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.ingest import PAYMENT_TOPIC, TRANSACTION_TOPIC
from ledgerflow.sources.tables import read_table

# The JSON types that the record schemas know for each field.
KNOWN_TYPES = {
    PAYMENT_TOPIC: {"fromAccount": ["string"], "toAccount": ["string"], "reference": ["string"],
                    "description": ["string"], "amount": ["number"]},
    TRANSACTION_TOPIC: {"reference": ["string"], "description": ["string"], "type": ["string"], "amount": ["number"],
                        "accountToCredit": ["string", "null"]},
}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _fields(text: str) -> Column:
    """Top-level fields of a text that is one complete JSON object, in written order; null for any other text."""
    # A second value or trailing text may parse alone or inside one of these wrappers, never inside both.
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", STRICT_JSON)
    whole = (F.size(in_array) == 1) & (F.map_keys(in_object) == F.array(F.lit("v")))
    return F.when(whole, F.map_entries(F.from_json(text, "map<string,variant>", STRICT_JSON)))


def _json_type(value: str) -> Column:
    kind = F.expr(f"schema_of_variant({value})")
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def field_usage(raw: DataFrame) -> DataFrame:
    """Per topic, field and JSON type: number of records, first and last time, and whether the schema knows it.

    Of a name that an object repeats, the last value counts.  Texts that aren't one complete JSON object are left out,
    and so are records in which a nested object repeats a name.
    """
    records = raw.where(F.col("topic").isin(*KNOWN_TYPES)).select("topic", "ts", _fields("value").alias("fields"))
    names = F.transform("fields", lambda f: f["key"])
    last = F.filter("fields", lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["key"]))
    used = (records.select("topic", "ts", F.explode(last).alias("f"))
            .select("topic", "ts", F.col("f.key").alias("field"), _json_type("f.value").alias("json_type")))
    known = F.lit(False)
    for topic, fields in KNOWN_TYPES.items():
        for field, types in fields.items():
            known = known | ((F.col("topic") == topic) & (F.col("field") == field) & F.col("json_type").isin(types))
    return (used.groupBy("topic", "field", "json_type")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
            .withColumn("declared", known))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and types found in the raw payment and transaction records."""
    return field_usage(read_table(spark, tables_dir, "raw_messages"))


SCHEMA_DRIFT_SQL = """
WITH records AS (
  SELECT topic, ts, CAST(value AS JSON) AS v FROM raw_messages
  WHERE topic IN ('payments-inflight', 'transactions') AND json_valid(value) AND json_type(value) = 'OBJECT'
), fields AS (
  SELECT topic, ts, unnest(json_keys(v)) AS field, v FROM records
), typed AS (
  SELECT topic, ts, field, CASE json_type(v, '$."' || field || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM fields
)
SELECT topic, field, json_type, COUNT(*) AS n_records, MIN(ts) AS first_seen, MAX(ts) AS last_seen,
       (topic, field, json_type) IN (
         ('payments-inflight', 'fromAccount', 'string'), ('payments-inflight', 'toAccount', 'string'),
         ('payments-inflight', 'reference', 'string'), ('payments-inflight', 'description', 'string'),
         ('payments-inflight', 'amount', 'number'), ('transactions', 'reference', 'string'),
         ('transactions', 'description', 'string'), ('transactions', 'type', 'string'),
         ('transactions', 'amount', 'number'), ('transactions', 'accountToCredit', 'string'),
         ('transactions', 'accountToCredit', 'null')) AS declared
FROM typed GROUP BY topic, field, json_type"""
