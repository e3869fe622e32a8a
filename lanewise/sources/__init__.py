"""Readers of landed files: typed CSV, text lines with positions, header-bound CSV, JSON and Parquet."""
