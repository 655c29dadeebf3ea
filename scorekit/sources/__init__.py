"""Table readers and writers: Parquet and CSV directories, raw CSV lines, and job outputs."""
