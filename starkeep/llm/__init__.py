"""Operators that turn a table of documents into training data for language models.

A table of documents has an integer `doc_id` and a `text`; some operators also read `lang` or
`source`. Other columns are never read, whatever their names. Nothing outside this package
depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
