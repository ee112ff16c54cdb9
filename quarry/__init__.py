"""quarry: batch reports, data mining and statistical learning on Spark DataFrames.

Sub-packages:

* ``sources``   -- declared-schema readers for the raw tables and text files, and the writers.
* ``functions`` -- Column-to-Column helpers (text cleaning, vector math, label snapping, binning).
* ``operators`` -- DataFrame-to-DataFrame building blocks (aggregates, itemsets, moments,
  classifiers, clustering, low-rank methods, evaluation).
* ``plans``     -- the end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the contact jobs.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so executors run the
    # Arrow and pandas steps without having the package installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
