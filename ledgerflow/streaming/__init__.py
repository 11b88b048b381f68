"""Structured Streaming versions of the wallet: scans, sinks, balances, settlement."""
