"""rill: table and event-stream analytics on Spark DataFrames.

The package is organised by what each module does:

* ``rill.sources``   - readers: delimited text, message-queue records, generated rows
* ``rill.sinks``     - writers: CSV folders, registered tables, JDBC, keyed tables
* ``rill.functions`` - column expressions: time, text, JSON, user functions
* ``rill.operators`` - DataFrame -> DataFrame operators: aggregates, windows,
  as-of joins, changelogs, rolling counts, lookups
* ``rill.streaming`` - Structured Streaming jobs and stream operators
* ``rill.plans``     - the named report and ingestion jobs built from the above
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value when Spark sends them to Python workers.

    Python functions defined here then run on
    executors where the package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
