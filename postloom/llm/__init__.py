"""Training data preparation for language models: extract, filter, deduplicate, mix and encode.

Nothing else in the library depends on this package. Operators that add columns overwrite columns
of the same name and preserve all others. Operators that return a new table ignore any extra input
columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
