"""Helpers for building ledgers and comparing results."""
