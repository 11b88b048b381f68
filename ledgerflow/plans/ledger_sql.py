"""SQL statements of the phase-0 ledger and deferred settlement.

They state, in plain SQL over the landed tables, what the DataFrame jobs
compute; tests run them on DuckDB and compare.  Other modules extend these
common table expressions.
"""

# One row per (source, seq), valid rows only, in ledger form with log order columns.
LEDGER_CTE = """
WITH up AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS rn
                 FROM payment_requests) WHERE rn = 1
), uq AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS rn
                 FROM ledger_postings) WHERE rn = 1
), ledger AS (
  SELECT 'payment' AS origin, 1 AS origin_rank, source, seq, log_offset, arrived_at, ts, account, amount,
         to_account AS account_to_credit, 'DEBIT' AS type,
         -CAST(amount AS BIGINT) AS signed
  FROM up WHERE account IS NOT NULL AND amount IS NOT NULL AND to_account IS NOT NULL
  UNION ALL
  SELECT 'posting', 0, source, seq, log_offset, arrived_at, ts, account, amount, account_to_credit, type,
         CASE WHEN type = 'CREDIT' THEN 1 ELSE -1 END * CAST(amount AS BIGINT)
  FROM uq WHERE account IS NOT NULL AND amount IS NOT NULL AND type IS NOT NULL
            AND (type <> 'DEBIT' OR account_to_credit IS NOT NULL)
)"""

# Deferred settlement: running balance per account, decisions, and one credit per debit.
SETTLED_CTE = LEDGER_CTE + """, running AS (
  SELECT *, CAST(SUM(signed) OVER (PARTITION BY account ORDER BY arrived_at, log_offset, origin_rank
                                   ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance_after
  FROM ledger
), decided AS (
  SELECT *, CASE WHEN type = 'DEBIT' THEN balance_after >= 0 END AS accepted FROM running
), settled AS (
  SELECT origin, 0 AS phase, source, seq, log_offset, arrived_at, origin_rank, account, amount,
         account_to_credit, type, balance_after, accepted, signed
  FROM decided
  UNION ALL
  SELECT origin, 1, source, seq, log_offset, arrived_at, origin_rank,
         CASE WHEN accepted THEN account_to_credit ELSE account END, amount, account_to_credit, 'CREDIT',
         CAST(NULL AS BIGINT), accepted, CAST(amount AS BIGINT)
  FROM decided WHERE type = 'DEBIT'
), balances AS (
  SELECT account, CAST(SUM(signed) AS BIGINT) AS balance,
         COUNT(*) FILTER (WHERE phase = 0 AND type = 'DEBIT' AND accepted) AS n_accepted,
         COUNT(*) FILTER (WHERE phase = 0 AND type = 'DEBIT' AND NOT accepted) AS n_reversed
  FROM settled GROUP BY account
)"""

SETTLED_LEDGER_SQL = SETTLED_CTE + """
SELECT origin, CAST(phase AS INTEGER) AS phase, source, seq, account, amount, account_to_credit, type,
       balance_after, accepted
FROM settled"""

WALLET_BALANCES_SQL = SETTLED_CTE + """
SELECT account, balance, n_accepted, n_reversed FROM balances"""

ACCOUNT_BALANCES_SQL = LEDGER_CTE + """
SELECT account, CAST(SUM(signed) AS BIGINT) AS balance, COUNT(*) AS n_rows FROM ledger GROUP BY account"""

RUNNING_BALANCE_SQL = LEDGER_CTE + """
SELECT origin, source, seq, account, type, amount,
       CAST(SUM(signed) OVER (PARTITION BY account ORDER BY arrived_at, log_offset, origin_rank
                              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM ledger"""

KEYED_FOLD_SQL = LEDGER_CTE + """, s AS (
  SELECT *, SUM(signed) OVER (PARTITION BY account ORDER BY arrived_at, log_offset, origin_rank
                              ROWS UNBOUNDED PRECEDING) AS run
  FROM ledger
)
SELECT origin, source, seq, account,
       CAST(run - LEAST(0, MIN(run) OVER (PARTITION BY account ORDER BY arrived_at, log_offset, origin_rank
                                          ROWS UNBOUNDED PRECEDING)) AS BIGINT) AS state
FROM s"""
