"""Text corpus preparation for language model training.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. See ``README.md`` in
this directory for the operators. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
