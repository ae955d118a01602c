"""Text corpus preparation for language-model training.

Each operator takes DataFrames and documents how it handles nulls, empty texts and duplicate rows.
``queries`` applies the operators to a data directory. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
