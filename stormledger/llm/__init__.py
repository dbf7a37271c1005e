"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

The rest of the library does not depend on this package. Unless documented otherwise, operators
preserve all input columns and overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
