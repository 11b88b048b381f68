"""Declared schemas of the logs and tables the jobs read and write.

Reads use these up front instead of inferring, which keeps file listing cheap
and makes streaming reads possible.
"""

from pyspark.sql import types as T

_S, _L, _I, _TS, _B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_LOG_HEAD = (("log_offset", _L), ("log_partition", _I), ("source", _S), ("seq", _L),
             ("batch_id", _L), ("ts", _TS), ("arrived_at", _TS))

# The payments log as landed: one Payment record per row, keyed by the account to debit.
PAYMENT_REQUESTS = _struct(*_LOG_HEAD, ("account", _S), ("from_account", _S), ("to_account", _S),
                           ("amount", _I), ("reference", _S), ("description", _S))

# External writes to the transactions log (deposits, fees, manual debits ...).
LEDGER_POSTINGS = _struct(*_LOG_HEAD, ("account", _S), ("amount", _I), ("account_to_credit", _S),
                          ("reference", _S), ("description", _S), ("type", _S))

BATCH_COMMITS = _struct(("source", _S), ("batch_id", _L), ("log", _S), ("committed_at", _TS),
                        ("n_records", _I))

RAW_MESSAGES = _struct(("log_offset", _L), ("topic", _S), ("log_partition", _I), ("ts", _TS),
                       ("key", _S), ("value", _S))

DOGS = _struct(("id", _L), ("name", _S), ("breed", _S), ("ts", _TS))

ACCOUNT_HOLDERS = _struct(("account", _S), ("principal", _S), ("holder_name", _S), ("kind", _S),
                          ("opened_at", _TS))

BALANCE_LOOKUPS = _struct(("lookup_id", _L), ("asked_at", _TS), ("account", _S), ("client", _S))

BALANCE_CHANGELOG = _struct(("log_offset", _L), ("log_partition", _I), ("account", _S),
                            ("balance", _L), ("ts", _TS))

TABLES = {
    "payment_requests": PAYMENT_REQUESTS,
    "ledger_postings": LEDGER_POSTINGS,
    "batch_commits": BATCH_COMMITS,
    "raw_messages": RAW_MESSAGES,
    "dogs": DOGS,
    "account_holders": ACCOUNT_HOLDERS,
    "balance_lookups": BALANCE_LOOKUPS,
    "balance_changelog": BALANCE_CHANGELOG,
}

# A transaction of the transactions log, in ledger form.
TRANSACTION = _struct(("account", _S), ("amount", _I), ("account_to_credit", _S), ("reference", _S),
                      ("description", _S), ("type", _S))

# Settled ledger rows: phase 0 are input rows, phase 1 the credits settlement generates.
SETTLED = _struct(("origin", _S), ("phase", _I), ("source", _S), ("seq", _L), ("account", _S),
                  ("amount", _I), ("account_to_credit", _S), ("type", _S), ("balance_after", _L),
                  ("accepted", _B))
