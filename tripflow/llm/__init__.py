"""Operators for preparing text corpora: cleaning, de-duplication, privacy, tokenisation and storage.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to a folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
