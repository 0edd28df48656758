"""strata: a PySpark sales warehouse.

Raw CRM and ERP extracts are ingested into a bronze layer, cleaned into a
silver layer and published as a gold star schema (customer and product
dimensions, sales fact), with data-quality checks, reports, incremental
merges and streaming ingestion. See ``strata.plans.queries`` for the named
queries and ``strata.plans.jobs`` for the layer jobs.
"""
