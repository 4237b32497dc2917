"""shoreline: a Spark-native customer analytics lakehouse.

Raw customer, order, payment, support-ticket and web-activity feeds are landed
(batch or incrementally), cleaned into typed silver tables, joined with
slowly-changing location and payment-method dimensions, widened into one
customer table and summarised into marts and reports.

Packages:

* ``functions`` - column-level cleaning and parsing rules (pure Column -> Column).
* ``operators`` - DataFrame -> DataFrame jobs: cleaners, dimensions, joins, marts.
* ``sources``   - batch readers and writers, the ingest manifest, the table layout.
* ``streaming`` - incremental file ingest, schema drift rescue, change-feed apply.
* ``plans``     - end-to-end jobs that read raw tables and write every layer.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
