"""Preparing web pages and documents as training text for language models."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
