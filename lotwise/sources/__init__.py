"""Readers: Parquet tables, word lists and CSV records held as text lines."""
