"""Vendor settlement reporting and analytics for an auction house's ledger, on Spark."""
