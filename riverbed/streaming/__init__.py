"""Sinks, catalog tables, key-value upserts and checkpointed stream runs."""
