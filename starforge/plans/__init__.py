"""Warehouse plans: silver builds, gold star schema, checks, reports, loads and deltas."""
