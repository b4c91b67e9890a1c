"""skuflow: inventory analytics and demand forecasting on Spark.

The package turns raw sales and stock exports into typed tables, segments SKUs
by revenue contribution and demand variability (ABC/XYZ), profiles demand by
calendar, customer type and warehouse, builds weekly and monthly lag features,
and fits, tunes, backtests and applies tree-ensemble forecasts with MLlib.

Layout:

- ``functions``: column expressions (date parsing, money parsing, rescaling).
- ``sources``: readers and writers (Parquet tables, CSV, object listings,
  all-or-nothing appends, batch-at-a-time loads).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: end-to-end jobs that read the export tables from a folder.
- ``streaming``: Structured Streaming versions of the ingest and the
  running aggregates.
"""

__version__ = "0.1.0"
