"""Writers: text lines, delimited files, JSON, Parquet tables and relational tables."""
