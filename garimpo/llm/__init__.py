"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They are
independent of the job-posting layers, and nothing else in the library imports them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
