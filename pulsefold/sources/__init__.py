"""Readers for Parquet tables, uploaded files, HDF5 folders and published documents."""
