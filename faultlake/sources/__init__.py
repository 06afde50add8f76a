"""Data sources and sinks: Parquet datasets, JSON Lines files, JDBC databases and ad-hoc SQL."""
