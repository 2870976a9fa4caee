"""Sentence-pair analytics on Spark: ingestion, features, classifiers and evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
