"""Readers for landed crawler output: Parquet tables, raw downloads and the ticker list."""
