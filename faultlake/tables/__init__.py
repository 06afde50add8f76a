"""Parquet-backed catalog tables: definitions, constraints and idempotent keyed writes."""
