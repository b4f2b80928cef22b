"""zoneflow: weekly book-list zones and a song-play star schema on Spark.

The book workload flattens landed bestseller documents, joins them to a retail
catalogue by ISBN, writes cleaned and curated Parquet zones and picks the
best-rated affordable book. The song-play workload stages event logs and song
metadata, builds a fact table and four dimensions, and checks them.

Every transform is a function from DataFrames to a DataFrame; sources and sinks
hold all I/O; ``zoneflow.plans`` composes them into jobs and ``zoneflow.jobs``
binds each job to a folder of input tables.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Python functions that run inside tasks (the archive unpacker, the Unicode
# normaliser) are shipped with the task, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
