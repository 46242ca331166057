"""Demand forecasting on Spark: builds quantile forecasts and reports from sales records."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
