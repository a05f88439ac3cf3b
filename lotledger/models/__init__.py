"""Models trained on historical ledger data: predictions, segments and anomaly scores."""
