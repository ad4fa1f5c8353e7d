"""convorec: a Spark-native chat-message to campaign recommender.

The library turns inbound chat messages into validated interaction tables,
unit message vectors, a user/campaign/intent graph and engagement totals,
then blends neighbour engagement with campaign popularity into top-k
campaign lists for every user in one distributed job.

Layout:
  functions/  column expressions (text rules, vector math, time helpers)
  sources/    readers of the raw tables and the table store that writes results
  operators/  DataFrame -> DataFrame building blocks
  plans/      named end-to-end jobs of (spark, source_dir) -> DataFrame
  streaming/  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"


def _ship_code_with_udfs() -> None:
    """Serialise this package's functions by value inside UDF closures.

    Executors then need no installed copy of the package; a deployment that
    ships it (for example with --py-files) works the same.
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_code_with_udfs()
