"""Whole jobs: the ledger, settlement timings, reports, upkeep."""
