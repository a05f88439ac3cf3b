"""Structured Streaming jobs that incrementally update stored tables as ledger files arrive."""
