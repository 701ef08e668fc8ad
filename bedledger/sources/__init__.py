"""Readers for the source tables: Parquet folders, catalogs, SQL warehouses and the raw feed."""
