"""Storage layer: Parquet tables, the warehouse that catalogs them, and shared scratch space."""
