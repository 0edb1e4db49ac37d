"""estrela: a PySpark engine that turns open-data award feeds into an analysis-ready star schema.

The package is organised by role:

- ``functions``: column-to-column helpers (title case, slugs, name folding, strict casts, calendar labels).
- ``operators``: DataFrame-to-DataFrame building blocks (top-1 per key, date spines, sketches, components).
- ``sources``: readers for the portal catalogue, paged record responses and downloaded files.
- ``sinks``: writers (CSV text, versioned catalogue tables, views, JDBC).
- ``plans``: the warehouse models and the reports built on them.
- ``streaming``: Structured Streaming jobs over the update feed and page responses.
- ``jobs``: one function per published query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Send this package's functions to Python workers by value, so executors need no install."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
