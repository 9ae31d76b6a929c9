"""Declared schemas, table loading, stored versions and physical layouts."""
