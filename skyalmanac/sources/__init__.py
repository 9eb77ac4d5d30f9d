"""Raw file readers, record formats and the resulting Parquet tables."""
