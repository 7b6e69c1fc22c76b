"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Each operator first selects its input columns (`doc_id` and
`text`, unless its docstring says otherwise), so extra columns are ignored.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
