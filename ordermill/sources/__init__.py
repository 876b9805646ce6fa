"""Readers for the shop's Parquet tables, manifests of CSV and JSON Lines files, and raw lines."""
