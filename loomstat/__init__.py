"""loomstat: data-science jobs on Spark DataFrames.

Four job families share one set of building blocks:

* a daily music-catalogue load (clean, key, join and merge seven tables),
* fuel-economy modelling (profiling, distribution fits, least squares,
  bootstrap and cross-validation),
* sleep-disorder classification (encoding, imputation, tuned classifiers),
* grain-image classification (preprocessing, batch scoring, explanations).

Every operator takes and returns Spark DataFrames and is expressed with the
DataFrame API so that Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (Arrow batch functions) are pickled by
# value, so executors need only NumPy, pandas and PyArrow, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
