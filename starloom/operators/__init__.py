"""Reusable DataFrame operators: dedup, lookups, intervals, merges, hierarchy and audits."""
