"""Dimension, fact, capacity, planning, ledger and cube jobs."""
