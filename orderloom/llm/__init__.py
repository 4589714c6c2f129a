"""Prepare text corpora for language-model training. The rest of the library doesn't depend on this."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
