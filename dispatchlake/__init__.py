"""dispatchlake: a PySpark medallion pipeline for food-delivery operations data.

Raw feeds of couriers, orders and order-status events land as JSON Lines files.
The library loads them into audited *bronze* tables, cleans, validates, scores
and enriches every row into *silver* tables without dropping any, and answers
business and data-quality questions over silver with DataFrame reports.

Packages:

- ``dispatchlake.functions``  column rules (cleansing, validation, enrichment)
- ``dispatchlake.sources``    JSON feeds, raw-line parsing and table storage
- ``dispatchlake.operators``  silver builders, reports, event analytics, quality
- ``dispatchlake.plans``      batch jobs wiring sources, silver and reports
- ``dispatchlake.streaming``  incremental file ingestion and streaming state
"""

__version__ = "0.1.0"
