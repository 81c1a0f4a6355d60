"""Readers: landed Parquet tables, API pages unwrapped with explicit schemas, paged API
sources read in parallel, staged JSON batches and SQL over warehouse tables."""
