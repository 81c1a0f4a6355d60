"""opsledger: Spark jobs for IT-operations and ERP data.

Three workloads, all expressed as DataFrame plans:

* monitoring - monthly network reports from device time series (availability,
  outages, latency, packet loss, bandwidth, alerts);
* service desk - unwrap landed API pages, keep cleaned ticket, SLA and user tables
  current with batch or streaming upserts, export dated JSON snapshots;
* ERP - account and job dimensions from versioned, multi-company staging tables.

Sub-packages: ``functions`` (Column -> Column helpers), ``sources`` (readers),
``operators`` (DataFrame -> DataFrame building blocks and table sinks), ``plans``
(end-to-end compositions), ``streaming`` (Structured Streaming jobs) and ``jobs``
(entry points that read a folder of Parquet tables and run one job).
"""

__version__ = "0.1.0"
