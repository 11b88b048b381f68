"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from ledgerflow.functions.columns import (
    is_exact, signed_amount, holder_signed_amount, utc_date, utc_day_number, utc_ts,
)
