"""Readers and writers: CSV deliveries and exports, Parquet tables and database tables."""
