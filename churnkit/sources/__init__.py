"""Readers and writers: Parquet tables, headered CSV, LibSVM text, numeric series, text lines."""
