"""tidewater: DataFrame operators for panel analytics, record cleaning and
price-series trading analytics on Apache Spark.

The package is organised by layer:

* ``tidewater.functions``  - column expressions (number parsing, percentages,
  address splitting, time buckets).
* ``tidewater.sources``    - declared table schemas, readers, writers, staging
  tables and views.
* ``tidewater.operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``tidewater.plans``      - whole jobs over a folder of tables, one function
  per published result.
* ``tidewater.streaming``  - Structured Streaming versions of the trading jobs.
"""

__version__ = "0.1.0"
