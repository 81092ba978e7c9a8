"""parcelstar: order-fulfilment and delivery analytics on Apache Spark.

The package cleans raw order headers and order lines, models them as a star
schema (a calendar, four dimensions, an order-grain fact and a wide analytics
table) and computes delivery punctuality, lead-time, cost and revenue KPIs by
carrier, warehouse, place, product and period.  Every operator is a
``DataFrame -> DataFrame`` function or a ``Column`` builder on built-in Spark
SQL functions, so Catalyst plans, prunes and pushes down the work and it runs
unchanged from a laptop to a cluster.

Layout:

* ``functions``  - Column builders: rounding, ratios, dates, labels, ranks.
* ``sources``    - explicit schemas, table readers, CSV and versioned writers.
* ``operators``  - cleaning, data quality, star-schema modelling, measures.
* ``plans``      - KPI tables, SQL views, analyses, dashboard datasets, jobs,
                   and ``catalog``: every report as ``f(spark, source_dir)``.
* ``streaming``  - Structured Streaming intake of the order feed.
"""

__version__ = "0.1.0"
