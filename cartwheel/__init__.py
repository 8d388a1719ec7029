"""cartwheel: Spark jobs for online-shop analytics.

The package cleans and profiles raw order and click-stream exports, loads them
into typed warehouse tables, flattens nested baskets into line items, checks
keys, types and daily completeness, and maintains daily sales, product,
customer and traffic-source marts, plus the reports and models built on them.

Layout:

* ``sources``   - reading the exports, CSV export files, the warehouse tables.
* ``functions`` - column expressions: literal/JSON normalisation, ids, money.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, baskets,
                  dimension lookups, profiling, itemsets, graph algorithms).
* ``plans``     - the named jobs, each ``job(spark, root, ...) -> DataFrame``.
* ``streaming`` - Structured Streaming ingest and continuously updated marts.
"""

__version__ = "0.1.0"
