"""Ledger readers, and writers for tables, snapshots and reports."""
