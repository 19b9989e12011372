"""Reading and writing tables, landed CSV files and file listings."""
