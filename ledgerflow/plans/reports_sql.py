"""SQL statements of the settled-ledger reports in ``reports.py`` (DuckDB dialect)."""

from ledgerflow.plans.ledger_sql import LEDGER_CTE, SETTLED_CTE

ACCOUNT_STATEMENT_SQL = SETTLED_CTE + """
SELECT account,
       row_number() OVER w AS line_no, origin, CAST(phase AS INTEGER) AS phase, source, seq, type, amount,
       CAST(SUM(signed) OVER w AS BIGINT) AS balance
FROM settled
WINDOW w AS (PARTITION BY account ORDER BY phase, arrived_at, log_offset, origin_rank ROWS UNBOUNDED PRECEDING)"""

DAILY_SETTLEMENT_TOTALS_SQL = SETTLED_CTE + """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day,
       COUNT(*) FILTER (WHERE accepted) AS n_accepted,
       CAST(COALESCE(SUM(amount) FILTER (WHERE accepted), 0) AS BIGINT) AS amount_accepted,
       COUNT(*) FILTER (WHERE NOT accepted) AS n_reversed,
       CAST(COALESCE(SUM(amount) FILTER (WHERE NOT accepted), 0) AS BIGINT) AS amount_reversed
FROM settled WHERE phase = 0 AND type = 'DEBIT' GROUP BY 1"""

REVERSAL_REPORT_SQL = SETTLED_CTE + """
SELECT account, COUNT(*) AS n_reversed, CAST(SUM(amount) AS BIGINT) AS reversed_amount,
       MIN(arrived_at) AS first_arrived_at, MAX(arrived_at) AS last_arrived_at
FROM settled WHERE phase = 0 AND type = 'DEBIT' AND NOT accepted GROUP BY account"""

COUNTERPARTY_FLOWS_SQL = SETTLED_CTE + """
SELECT account AS payer, account_to_credit AS recipient, COUNT(*) AS n_payments,
       CAST(SUM(amount) AS BIGINT) AS amount
FROM settled WHERE phase = 0 AND type = 'DEBIT' AND accepted GROUP BY 1, 2"""

TOP_ACCOUNTS_BY_VOLUME_SQL = SETTLED_CTE + """, per AS (
  SELECT account, CAST(SUM(amount) AS BIGINT) AS amount, COUNT(*) AS n_payments
  FROM settled WHERE phase = 0 AND type = 'DEBIT' AND accepted GROUP BY account
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC, account ASC) AS INTEGER) AS rank, account, amount, n_payments
  FROM per
)
SELECT * FROM ranked WHERE rank <= 100"""

OVERDRAWN_ACCOUNTS_SQL = SETTLED_CTE + """, per AS (
  SELECT account, CAST(SUM(signed) AS BIGINT) AS balance,
         COUNT(*) FILTER (WHERE phase = 0 AND origin = 'posting' AND type <> 'CREDIT' AND type <> 'DEBIT')
           AS n_non_credit_postings,
         COUNT(*) FILTER (WHERE phase = 1 AND amount < 0) AS n_negative_received
  FROM settled GROUP BY account
)
SELECT * FROM per WHERE balance < 0"""

SETTLEMENT_RECONCILIATION_SQL = SETTLED_CTE + """
SELECT account,
  CAST(COALESCE(SUM(amount) FILTER (WHERE phase = 0 AND origin = 'posting' AND type = 'CREDIT'), 0) AS BIGINT)
    AS deposits,
  CAST(COALESCE(-SUM(amount) FILTER (WHERE phase = 0 AND origin = 'posting' AND type <> 'CREDIT'
                                     AND type <> 'DEBIT'), 0) AS BIGINT) AS other_postings,
  CAST(COALESCE(SUM(amount) FILTER (WHERE phase = 0 AND type = 'DEBIT'), 0) AS BIGINT) AS debits_out,
  CAST(COALESCE(SUM(amount) FILTER (WHERE phase = 1 AND accepted), 0) AS BIGINT) AS credits_in,
  CAST(COALESCE(SUM(amount) FILTER (WHERE phase = 1 AND NOT accepted), 0) AS BIGINT) AS reversals_in,
  CAST(SUM(signed) AS BIGINT) AS balance
FROM settled GROUP BY account"""

SETTLEMENT_AUDIT_SQL = SETTLED_CTE + """, d AS (
  SELECT origin, source, seq, amount, account, account_to_credit, accepted FROM settled
  WHERE phase = 0 AND type = 'DEBIT'
), c AS (SELECT origin, source, seq, amount, account FROM settled WHERE phase = 1)
SELECT 'one_credit_per_debit' AS check_name,
       CAST((SELECT COUNT(*) FROM d WHERE (SELECT COUNT(*) FROM c WHERE c.origin = d.origin AND c.source = d.source
                                           AND c.seq = d.seq) <> 1) AS BIGINT) AS n_violations
UNION ALL SELECT 'credit_amount', CAST(COUNT(*) AS BIGINT) FROM c JOIN d USING (origin, source, seq)
  WHERE c.amount IS DISTINCT FROM d.amount
UNION ALL SELECT 'credit_target', CAST(COUNT(*) AS BIGINT) FROM c JOIN d USING (origin, source, seq)
  WHERE c.account IS DISTINCT FROM (CASE WHEN d.accepted THEN d.account_to_credit ELSE d.account END)
UNION ALL SELECT 'orphan_credit', CAST(COUNT(*) AS BIGINT) FROM c ANTI JOIN d USING (origin, source, seq)
UNION ALL SELECT 'balance_sum', CAST(CASE WHEN SUM(signed) = SUM(signed) FILTER (WHERE phase = 0 AND type <> 'DEBIT')
                                THEN 0 ELSE 1 END AS BIGINT) FROM settled"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = LEDGER_CTE + """, roles AS (
  SELECT account, CASE WHEN origin = 'payment' THEN 'payer' ELSE 'posting' END AS role, arrived_at FROM ledger
  UNION ALL
  SELECT account_to_credit, 'recipient', arrived_at FROM ledger WHERE origin = 'payment'
)
SELECT account, COUNT(*) FILTER (WHERE role = 'payer') AS n_paid,
       COUNT(*) FILTER (WHERE role = 'recipient') AS n_named_recipient,
       COUNT(*) FILTER (WHERE role = 'posting') AS n_postings,
       MIN(arrived_at) AS first_arrived_at, MAX(arrived_at) AS last_arrived_at
FROM roles GROUP BY account"""

FIRST_SEEN_ACCOUNTS_SQL = LEDGER_CTE + """, roles AS (
  SELECT account AS acct, 0 AS role_rank, CASE WHEN origin = 'payment' THEN 'payer' ELSE 'posting' END AS role,
         arrived_at, log_offset, origin_rank, origin, source, seq FROM ledger
  UNION ALL
  SELECT account_to_credit, 1, 'recipient', arrived_at, log_offset, origin_rank, origin, source, seq
  FROM ledger WHERE origin = 'payment'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY acct ORDER BY arrived_at, log_offset, origin_rank, role_rank) AS rn
  FROM roles
)
SELECT acct AS account, arrived_at AS first_arrived_at, origin AS first_origin, source AS first_source,
       seq AS first_seq, role AS first_role
FROM ranked WHERE rn = 1"""

UNREGISTERED_ACCOUNTS_SQL = LEDGER_CTE + """, names AS (
  SELECT account FROM ledger
  UNION ALL
  SELECT account_to_credit FROM ledger WHERE origin = 'payment' AND account_to_credit <> account
)
SELECT account, COUNT(*) AS n_rows FROM names
WHERE account NOT IN (SELECT account FROM account_holders)
GROUP BY account"""

HOLDER_BALANCES_SQL = SETTLED_CTE + """
SELECT h.principal, COUNT(*) AS n_accounts, CAST(SUM(b.balance) AS BIGINT) AS balance
FROM balances b LEFT JOIN account_holders h ON b.account = h.account
GROUP BY h.principal"""

REGROUPED_BALANCES_SQL = LEDGER_CTE + """
SELECT h.principal,
       CAST(SUM(CASE WHEN l.type = 'DEBIT' THEN -CAST(l.amount AS BIGINT) ELSE l.amount END) AS BIGINT) AS balance,
       COUNT(*) AS n_rows
FROM ledger l LEFT JOIN account_holders h ON l.account = h.account
GROUP BY h.principal"""
