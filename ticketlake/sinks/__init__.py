"""Writers: versioned Parquet tables, the landing area of raw pages, and JDBC loads."""
