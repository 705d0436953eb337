"""Operators that turn raw documents into training data for language models.

The Arrow functions below run on executors. They are shipped by value, so a
cluster needs this package only where the job is submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
