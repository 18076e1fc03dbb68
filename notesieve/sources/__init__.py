"""I/O for Parquet tables, versioned outputs, rule files, SQL databases and scratch space."""
