"""Factory sensor telemetry analytics on Spark.

Readings from machines (temperature, pressure, vibration, power, production and
defect rates, per shift) are turned into KPI reports, quality and maintenance
alerts, risk clusters, a machine-shift graph and windowed anomaly alerts, and are
kept in a versioned Parquet table that can be updated, audited, compared,
restored and read as of an earlier version or time.

Layout:

* ``shopfloor.functions`` - column expressions shared by every job (NaN-safe
  means, rounding, strict parsers, UTC calendar arithmetic).
* ``shopfloor.sources`` - typed readers for CSV and JSON-lines input and the
  Parquet / CSV exports.
* ``shopfloor.operators`` - DataFrame-in, DataFrame-out building blocks.
* ``shopfloor.plans`` - jobs that read a folder of tables and compose operators.
* ``shopfloor.streaming`` - Structured Streaming versions of the alert jobs.
"""

__version__ = "0.1.0"
