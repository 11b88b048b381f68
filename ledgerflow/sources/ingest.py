"""Ingest: decode raw JSON records and CSV lines, quarantine what does not fit.

Decoding runs on Spark's built-in JSON variant functions, so every check is a
JVM-side expression: a record that fails gets the first failed check as its
reason and the job keeps going.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYMENT_TOPIC, TRANSACTION_TOPIC, DOGS_TOPIC = "payments-inflight", "transactions", "dogs"

# Required value fields per topic and their JSON types; amount must be an integer within 32 bits.
PAYMENT_FIELDS = {"fromAccount": "STRING", "toAccount": "STRING", "reference": "STRING",
                  "description": "STRING", "amount": "INT32"}
TRANSACTION_FIELDS = {"reference": "STRING", "description": "STRING", "type": "STRING", "amount": "INT32"}
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def _json_object(text: str) -> Column:
    """The text parsed as one JSON object, or null when it is not exactly one complete object."""
    parsed = F.expr(f"try_parse_json({text})")
    is_object = F.expr(f"schema_of_variant(try_parse_json({text}))").startswith("OBJECT")
    # A second value or trailing text may parse alone or inside one of these wrappers, never inside both.
    whole = F.expr(f"try_parse_json(concat('[', {text}, ']')) IS NOT NULL "
                   f"AND try_parse_json(concat('{{\"v\":', {text}, '}}')) IS NOT NULL")
    return F.when(is_object & whole, parsed)


def _field_type(var: str, name: str) -> Column:
    """JSON type of a field: null when absent, 'VOID' when JSON null."""
    return F.expr(f"schema_of_variant(variant_get({var}, '$.{name}'))")


def _present(var: str, name: str) -> Column:
    t = _field_type(var, name)
    return t.isNotNull() & (t != "VOID")


def _type_ok(var: str, name: str, kind: str) -> Column:
    t = _field_type(var, name)
    if kind == "STRING":
        return t == "STRING"
    value = F.expr(f"try_variant_get({var}, '$.{name}', 'bigint')")
    return (t == "BIGINT") & value.between(INT32_MIN, INT32_MAX)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def decode_records(raw: DataFrame) -> DataFrame:
    """Decode payment and transaction records; one output row per input record.

    reason is the first failed check: null_value, null_key, bad_json,
    missing_field, bad_type, no_recipient; null for a valid record.
    """
    df = raw.where(F.col("topic").isin(PAYMENT_TOPIC, TRANSACTION_TOPIC)) \
        .withColumn("_k", _json_object("key")).withColumn("_v", _json_object("value"))
    is_pay = F.col("topic") == PAYMENT_TOPIC

    def checks(fields: dict) -> tuple[Column, Column]:
        missing = ~_all([_present("_v", f) for f in fields] + [_present("_k", "fromAccount")])
        bad = ~_all([_type_ok("_v", f, kind) for f, kind in fields.items()] + [_type_ok("_k", "fromAccount", "STRING")])
        return missing, bad

    pay_missing, pay_bad = checks(PAYMENT_FIELDS)
    tx_missing, tx_bad = checks(TRANSACTION_FIELDS)
    atc_bad = _present("_v", "accountToCredit") & ~_type_ok("_v", "accountToCredit", "STRING")
    no_recipient = (F.expr("try_variant_get(_v, '$.type', 'string')") == "DEBIT") & ~_present("_v", "accountToCredit")
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("key").isNull(), "null_key")
              .when(F.col("_k").isNull() | F.col("_v").isNull(), "bad_json")
              .when(F.when(is_pay, pay_missing).otherwise(tx_missing), "missing_field")
              .when(F.when(is_pay, pay_bad).otherwise(tx_bad | atc_bad), "bad_type")
              .when(~is_pay & no_recipient, "no_recipient"))
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def get(var: str, name: str, dtype: str) -> Column:
        return F.when(ok, F.expr(f"try_variant_get({var}, '$.{name}', '{dtype}')"))

    return df.select(
        "log_offset", "topic", ok.alias("valid"), "reason",
        get("_k", "fromAccount", "string").alias("account"), get("_v", "amount", "int").alias("amount"),
        F.when(ok, F.when(is_pay, F.expr("try_variant_get(_v, '$.toAccount', 'string')"))
               .otherwise(F.expr("try_variant_get(_v, '$.accountToCredit', 'string')"))).alias("counterparty"),
        F.when(ok & ~is_pay, F.expr("try_variant_get(_v, '$.type', 'string')")).alias("type"),
        F.when(ok, F.expr("try_variant_get(_v, '$.reference', 'string')")).alias("reference"),
        F.when(ok, F.expr("try_variant_get(_v, '$.description', 'string')")).alias("description"),
        "key", "value")


# A CSV field: double-quoted (quotes removed, content kept) or bare (no comma, no quote).
_FIELD = r'(?:"([^"]*)"|([^,"]*))'
CSV_LINE = "^" + ",".join([_FIELD] * 4) + "$"
TS_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_dog_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse dogs CSV lines (id,name,breed,timestamp); ``good`` marks lines that meet every rule.

    A good line has exactly four fields, a decimal integer id within 64 bits, non-empty name
    and breed, and a 'yyyy-MM-dd HH:mm:ss' UTC timestamp.  ``keep`` names further raw columns to pass on.
    """
    lines = raw.where(F.col("topic") == DOGS_TOPIC)
    shape_ok = F.col("value").rlike(CSV_LINE)

    def field(i: int) -> Column:
        quoted, bare = F.regexp_extract("value", CSV_LINE, 2 * i + 1), F.regexp_extract("value", CSV_LINE, 2 * i + 2)
        is_quoted = F.regexp_extract("value", "^" + ",".join([r'("[^"]*"|[^,"]*)'] * 4) + "$", i + 1).startswith('"')
        return F.when(is_quoted, quoted).otherwise(bare)

    parsed = lines.select("log_offset", *keep, "value", shape_ok.alias("_shape"), field(0).alias("_id"),
                          field(1).alias("name"), field(2).alias("breed"), field(3).alias("_ts"))
    shaped = (F.col("value").isNotNull() & F.col("_shape") & F.col("_id").rlike(r"^-?[0-9]+$") & F.col("_id").try_cast("bigint").isNotNull()
              & (F.length("name") > 0) & (F.length("breed") > 0) & F.col("_ts").rlike(TS_TEXT))
    parsed = parsed.withColumn("_ok", F.coalesce(shaped, F.lit(False)))
    parsed = parsed.withColumn("ts", F.when(F.col("_ok"), F.expr(
        "try_to_timestamp(concat(_ts, ' UTC'), 'yyyy-MM-dd HH:mm:ss z')")))
    good = F.col("_ok") & F.col("ts").isNotNull()
    return parsed.select(
        "log_offset", *keep, "value", good.alias("good"),
        F.when(good, F.col("_id").try_cast("bigint")).alias("id"),
        F.when(good, F.col("name")).alias("name"), F.when(good, F.col("breed")).alias("breed"),
        F.when(good, F.col("ts")).alias("ts"),
        F.when(F.col("value").isNull(), "null_value").when(~good, "bad_csv").alias("reason"))


def upsert_by_key(table: DataFrame, updates: DataFrame, key: str, order: str) -> DataFrame:
    """Merge ``updates`` into ``table`` by ``key``: the update with the greatest ``order`` wins.

    Implemented as one union and one max_by per key (a single shuffle), so a
    key updated many times costs one partial row per input split.
    """
    cols = [c for c in table.columns if c != key]
    t = table.select(key, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_ord"), *cols)
    u = updates.select(key, F.lit(1).alias("_src"), F.col(order).cast("bigint").alias("_ord"), *cols)
    merged = t.unionByName(u).groupBy(key).agg(
        F.max_by(F.struct(*cols), F.struct("_src", "_ord")).alias("_row"))
    return merged.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
