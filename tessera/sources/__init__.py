"""Reading and writing tables: parquet tables, CSV folders, workbooks, JDBC and partitioned marts."""
