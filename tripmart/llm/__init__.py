"""Operators that turn a DataFrame of documents into training data for language models.

The input has an integer ``doc_id`` column, a ``text`` column and any number of additional columns.
Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces its own output, including duplicate rows and rows with a null ID;
- additional columns are passed through, or overwritten if an output column has the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
