"""Readers and writers: Parquet tables, CSV prediction files, text reports and
the batch loaders that keep the county and snapshot tables current."""
