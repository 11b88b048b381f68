"""ledgerflow: keyed event logs and payment ledgers on Spark.

Payments become debits, a transactions log folds into running and
materialized account balances, and every debit is settled (accepted or
reversed) against the funds available at its point in the log.  Around that
core sit ingest jobs (JSON/CSV decoding with quarantine, Avro datasets,
incremental relational polling), log upkeep (replay, retention,
repartitioning, committed reads) and Structured Streaming versions of the
stateful parts.

Every job is a plain Spark plan over DataFrames; see README.md.
"""

__all__ = ["session", "schemas"]
