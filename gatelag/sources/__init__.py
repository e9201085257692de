"""I/O for tables, raw CSV files, JSON reports and the shared working directory."""
