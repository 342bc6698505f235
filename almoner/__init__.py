"""Spark jobs for a grant maker: tax-return loads, rule rollovers and tabular models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executors can run its helpers without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
