"""Writers for reports, exports and Parquet tables."""
