"""Readers: raw log text folders, Parquet datasets and catalog tables."""
