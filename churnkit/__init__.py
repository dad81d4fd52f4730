"""Spark-native profiling and binary classification of customer tables.

The package is organised as Spark users organise jobs:

* ``sources``   -- readers and writers (tables, CSV, LibSVM text, numeric series, text lines)
* ``functions`` -- column-expression helpers (number parsing, hashing, vector arithmetic)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (statistics, scaling,
  training, scoring, evaluation, text counting)
* ``plans``     -- complete jobs that read the tables and compose the operators
* ``streaming`` -- Structured Streaming jobs with restartable state
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside tasks (grouped-map and batch-map steps) are
# shipped to the workers by value, so executors need no separate installation of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
