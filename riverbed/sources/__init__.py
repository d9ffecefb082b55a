"""Readers: landed topics, dimension tables, ordered replay, JDBC and text."""
