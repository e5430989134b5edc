"""Operators that turn raw text into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` column and a
`text` column, reads no other columns, and treats null text as an empty string.
"""

import sys

from pyspark import cloudpickle

from equisift import errors

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
