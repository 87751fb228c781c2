"""themeweave: find recurring themes in large tables of free-text survey answers with Spark.

The library lands questionnaire exports as an all-text survey table, slices it by
respondent attributes, turns each answer sheet's comments into a vector, groups the
vectors with an exact distributed cosine DBSCAN, and assembles the evidence (every
one-off answer plus one representative per theme) that a language model turns into
findings. Every stage is a plain ``DataFrame -> DataFrame`` function.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this package's functions to Python workers by value, so executors run the
    # UDF code without the package being installed there.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
