"""lodestone: Spark jobs that turn registers published as per-region ZIP archives of
dBASE tables into clean, analysis-ready tables.

Layout:
  functions/  column expressions (listing text, event splitting, time parsing)
  operators/  DataFrame -> DataFrame steps (cleaning, entities, checks, listings, reports)
  sources/    readers and writers (archives, dBASE decoding, partitioned data sets, CSV, JDBC)
  plans/      composed runs (ingest, initial load, incremental refresh, publishing)
  streaming/  Structured Streaming versions of the stateful steps
  jobs/       ready-made jobs over a folder of input tables, one per report or step
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's code to Python workers with each task (pickled by value), so
    executor-side functions work even where the package is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
