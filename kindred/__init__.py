"""kindred: post similarity and who-to-follow recommendations on Spark.

The package is a set of DataFrame-to-DataFrame functions.  Nothing in it
creates a session or touches storage at import time.

Layout:

* ``functions``  column expressions (text cleaning, JSON post decoding,
  vector arithmetic, sign-random-projection bucket keys)
* ``sources``    readers and writers for the post topic, the JSONL feed,
  the post dump and the stored tables
* ``operators``  the jobs themselves: bucketing, pairing, similarity
  search, likes, feeds, recommendations, the keyed post store
* ``plans``      named end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

import sys as _sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends UDFs and
    kernels to Python workers, so workers need not have it installed."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
