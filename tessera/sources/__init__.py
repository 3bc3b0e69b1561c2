"""Readers and writers: Parquet tables, delimited files, image and WAV folders, weights."""
