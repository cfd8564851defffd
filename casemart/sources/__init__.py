"""Readers and writers: JSON pages, CSV extracts, Parquet layers and scratch space."""
