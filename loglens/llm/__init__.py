"""Preparation of text corpora for language-model training, as distributed Spark jobs.

Python functions of this package travel to the executors with the job, so the
package need not be installed there (its third-party dependencies must be).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
