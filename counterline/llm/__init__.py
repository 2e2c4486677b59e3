"""Training-data preparation on Spark: filtering, de-duplication, mixing and packing of text corpora."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
