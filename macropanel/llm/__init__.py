"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes documents with an integer ``doc_id`` and a string ``text`` and
returns every input row with result columns added. Input columns pass through, except that result columns overwrite
any with the same name. Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need the numeric libraries but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
