"""Data quality audits that measure and diagnose issues without modifying the data."""
