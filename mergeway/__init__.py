"""mergeway: an entity-integration engine on Spark.

Keyed copies of records from many systems (webhook deliveries, full polls,
change-data-capture logs, a legacy hub's export) are landed as DataFrames,
merged into master records and published as change feeds.  Every job is a
function from DataFrames to a DataFrame, so the same code runs as a batch job
and inside a Structured Streaming ``foreachBatch``.

Sub-packages:

* ``functions`` – column expressions: JSON paths, cleaning rules, keys.
* ``sources``   – typed readers for the landed tables and landing rules.
* ``operators`` – reusable table operators: resolution joins, change
  detection, publishing, parity checks.
* ``plans``     – the business jobs (masters, feeds, checks) composed from
  the operators.
* ``streaming`` – Structured Streaming drivers with checkpointed state.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no installed copy of it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
