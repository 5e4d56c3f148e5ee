"""Field-sales analytics on Spark.

Builds the customer portfolio, product mix, service times, territory views and
route plans of a field-sales team from ERP extracts, visit logs and saved route
plans. Every job is a DataFrame plan: operators in :mod:`fieldroute.operators`
take and return DataFrames, :mod:`fieldroute.plans` wires them to tables on
disk, :mod:`fieldroute.sources` reads and writes those tables, and
:mod:`fieldroute.streaming` keeps some outputs current from appended rows.
"""

DEFAULT_AS_OF = "2026-07-20"
