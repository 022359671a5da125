"""Jobs that prepare text corpora for model training: sharding, deduplication, quality
filters, license scans, tokenizing, packing and vector search.

Python code of this package is sent to the executors with each task, so they need no
installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
