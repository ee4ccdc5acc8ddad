"""Scalable query plan helpers: checkpoints with size metrics, size-aware lookup joins and running totals."""
