"""DataFrame -> DataFrame building blocks.

``monitoring``: series pages to samples, device and instance selection, monthly metrics,
outages and alerts. ``records``: record flattening, version choice, paging. ``versions``:
latest staged versions and registry lookups. ``tables``: typed table layouts, validated
loads and keyed upserts on Parquet.
"""
