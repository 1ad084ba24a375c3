"""marketlens: whole-market equity analytics on Spark.

Every stock is analysed at once as DataFrame operators over a ``(symbol, ts)``
keyed table: cleaning and resampling of price bars, technical indicators,
signal summaries, fundamentals, sector lists, reports and streaming refresh.
"""

__version__ = "0.1.0"


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions that run inside tasks (grouped pandas passes, stream state
    handlers, file writers) then work even where executors cannot import this
    package, for example a cluster started without ``--py-files``.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
