"""Operators: lookups, windows, aggregates, lateness, triggers, state, sessions."""
