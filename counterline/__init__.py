"""counterline: retail point-of-sale analytics and bulk table changes on Apache Spark.

The package turns the tables of a multi-store shop (sales, stock, staff, locations,
offers, settings) and its logs (change requests, image uploads) into reports,
listings, exports and new table snapshots.  Every operator is a function from
DataFrames to DataFrames; nothing collects table rows on the Spark driver.
"""

import sys

from pyspark import cloudpickle

__all__ = ["session", "schemas"]

# Tasks carry this package's functions with them, so executors need no copy of it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
