"""Training, scoring and explaining risk models on distributed feature tables.

- ``scorers``, ``tuning`` and ``backtest`` define and run model comparisons.
- ``logistic`` and ``boosting`` fit models from statistics that Spark aggregates over ``blocks`` of rows;
  ``bins`` and ``histograms`` provide the aggregates for boosting.
- ``inference`` computes predictions and explanations inside Spark tasks.
- ``registry`` stores fitted ``trees`` in two regular tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
