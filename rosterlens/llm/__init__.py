"""Preparing text corpora for language-model training: scoring, filtering, deduplicating, sharding, packing.

The package's functions travel to Python workers by value, so the workers need
no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
