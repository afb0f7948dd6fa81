"""I/O for Parquet tables, CSV files, versioned outputs and the shared work directory."""
