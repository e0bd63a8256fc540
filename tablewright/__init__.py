"""tablewright: build, maintain and check analytics tables with Spark.

The library turns a query (a DataFrame) and a target table into the next
state of that table: full rebuilds, incremental upserts, schema evolution,
type-2 history, contracts and data checks, CSV seed loads and a small set of
warehouse-compatible functions.  Everything is expressed with DataFrames and
Spark SQL so that Catalyst plans it and the cluster runs it.

Layout:

* ``sources``   - reading raw tables and parsing CSV seed text.
* ``functions`` - column expressions with the warehouse's NULL and date rules.
* ``operators`` - the building blocks: publishing, incremental strategies,
  schema policies, snapshots, contracts, checks, freshness and profiles.
* ``plans``     - the models and jobs of the visits/people warehouse built
  from those blocks.
* ``streaming`` - Structured Streaming variants of the loads.
"""

__version__ = "0.1.0"
