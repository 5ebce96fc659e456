"""Reusable DataFrame operators: the price join, look-back windows, leaderboards,
reconciliation, interval algebra and approximate aggregates."""
