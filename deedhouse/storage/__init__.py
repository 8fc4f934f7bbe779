"""Storage layer for partitioned Parquet tables, the warehouse and scratch space."""
