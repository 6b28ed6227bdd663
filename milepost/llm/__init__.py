"""Text preprocessing for LLM training: filtering, deduplication, scanning, token files, packing and archives.

This package is separate from the accident pipelines: it uses their shared utilities, but they do not depend on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
