"""featureflow: text statistics, feature engineering, linear models and PCA as Spark DataFrame jobs.

The package is organised by layer:

* ``functions`` - Column-to-Column expressions (text cleaning, vector maths, hashing, metrics).
* ``sources``   - readers and validators that turn the raw tables into typed DataFrames, and
                  keyed parquet tables that support insert-if-absent and replace-by-key writes.
* ``operators`` - DataFrame-to-DataFrame operators (global ordering, encoders, linear algebra,
                  trainers, evaluation).
* ``plans``     - the end-to-end jobs, each a function of ``(spark, table_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest, counting and scoring jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (mapInArrow, applyInPandas) are shipped by value,
# so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
