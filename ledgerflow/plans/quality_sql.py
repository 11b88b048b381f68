"""SQL statements of the data-quality jobs in ``quality.py`` (DuckDB dialect)."""

UNIQUE_PAYMENTS = """
WITH up AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS rn
                              FROM payment_requests) WHERE rn = 1
), uq AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS rn
                              FROM ledger_postings) WHERE rn = 1
)"""

IDEMPOTENT_INGEST_SQL = UNIQUE_PAYMENTS + "\nSELECT * FROM up"

PAYMENT_VALIDATION_SQL = UNIQUE_PAYMENTS + """
SELECT source, seq, log_offset,
       CASE WHEN account IS NULL THEN 'null_key' WHEN amount IS NULL THEN 'null_amount'
            WHEN to_account IS NULL THEN 'no_recipient' END AS reason
FROM up WHERE account IS NULL OR amount IS NULL OR to_account IS NULL"""

RETRIED_PAYMENTS_SQL = """
SELECT source, seq, COUNT(DISTINCT log_offset) AS n_offsets, COUNT(*) AS n_rows,
       MIN(arrived_at) AS first_arrived_at, MAX(arrived_at) AS last_arrived_at,
       COUNT(DISTINCT (account, from_account, to_account, amount, reference, description)) = 1 AS same_payload
FROM payment_requests GROUP BY source, seq HAVING COUNT(DISTINCT log_offset) > 1"""

LATE_ARRIVALS_SQL = UNIQUE_PAYMENTS + """
SELECT source, seq, account, ts, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM up WHERE epoch_us(arrived_at) - epoch_us(ts) > 3600000000"""

REFERENCE_REUSE_SQL = UNIQUE_PAYMENTS + """
SELECT account, reference, COUNT(*) AS n_payments, COUNT(DISTINCT source) AS n_sources
FROM up WHERE account IS NOT NULL GROUP BY account, reference HAVING COUNT(*) >= 2"""

UNKNOWN_TYPE_POSTINGS_SQL = UNIQUE_PAYMENTS + """
SELECT type, COUNT(*) AS n_rows, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS amount_sum,
       COUNT(*) FILTER (WHERE amount IS NULL) AS n_null_amount
FROM uq WHERE type IS NULL OR (type <> 'CREDIT' AND type <> 'DEBIT') GROUP BY type"""

DEPOSIT_TO_CREDIT_SQL = UNIQUE_PAYMENTS + """
SELECT source, seq, account, amount, CAST(NULL AS VARCHAR) AS account_to_credit, '#0' AS reference,
       'Deposit' AS description, 'CREDIT' AS type
FROM uq WHERE upper(trim(type)) = 'CREDIT' AND account IS NOT NULL AND amount IS NOT NULL"""

SOURCE_SEQUENCE_GAPS_SQL = """
WITH s AS (
  SELECT DISTINCT 'payments-inflight' AS log, source, seq FROM payment_requests WHERE seq >= 1
  UNION
  SELECT DISTINCT 'transactions', source, seq FROM ledger_postings WHERE seq >= 1
), g AS (
  SELECT log, source, COALESCE(LAG(seq) OVER (PARTITION BY log, source ORDER BY seq), 0) AS prev, seq FROM s
)
SELECT log, source, prev + 1 AS gap_start, seq - 1 AS gap_end, seq - prev - 1 AS n_missing
FROM g WHERE seq - prev > 1"""

BATCH_COMPLETENESS_SQL = """
WITH stored AS (
  SELECT 'payments-inflight' AS log, source, batch_id, seq FROM payment_requests
  UNION ALL SELECT 'transactions', source, batch_id, seq FROM ledger_postings
), found AS (
  SELECT log, source, batch_id, COUNT(DISTINCT seq) AS n_found FROM stored GROUP BY ALL
), markers AS (
  SELECT log, source, batch_id, COUNT(*) AS n_markers, arg_max(n_records, committed_at) AS n_expected
  FROM batch_commits GROUP BY ALL
)
SELECT COALESCE(f.log, m.log) AS log, COALESCE(f.source, m.source) AS source,
       COALESCE(f.batch_id, m.batch_id) AS batch_id, COALESCE(m.n_markers, 0) AS n_markers,
       m.n_expected, COALESCE(f.n_found, 0) AS n_found,
       CASE WHEN m.n_markers IS NULL THEN 'uncommitted'
            WHEN COALESCE(f.n_found, 0) = m.n_expected THEN 'complete' ELSE 'mismatch' END AS status
FROM found f FULL OUTER JOIN markers m ON f.log = m.log AND f.source = m.source AND f.batch_id = m.batch_id"""

COMMITTED_READ_SQL = """
SELECT * FROM payment_requests p
WHERE EXISTS (SELECT 1 FROM batch_commits c WHERE c.log = 'payments-inflight' AND c.source = p.source
              AND c.batch_id = p.batch_id)"""

RECIPIENT_SPELLING_VARIANTS_SQL = UNIQUE_PAYMENTS + """, per AS (
  SELECT to_account, COUNT(*) AS n_payments FROM up WHERE to_account IS NOT NULL GROUP BY to_account
), canon AS (
  SELECT upper(regexp_replace(account, '^\\s+|\\s+$', '', 'g')) AS k, MIN(account) AS canonical
  FROM account_holders GROUP BY 1 HAVING COUNT(*) = 1
)
SELECT per.to_account, canon.canonical, per.n_payments
FROM per JOIN canon ON upper(regexp_replace(per.to_account, '^\\s+|\\s+$', '', 'g')) = canon.k
WHERE per.to_account NOT IN (SELECT account FROM account_holders)"""

CHANGELOG_RESTORE_SQL = """
SELECT account, balance, log_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY log_offset DESC) AS rn FROM balance_changelog
) WHERE rn = 1 AND balance IS NOT NULL"""
