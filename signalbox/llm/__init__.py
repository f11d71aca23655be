"""Operators that turn a raw text corpus into training data for language models.

Each module defines one DataFrame operator, and :mod:`signalbox.llm.queries` applies them to a folder of
tables. Unless documented otherwise, null text is treated as empty, empty input produces an empty result,
and an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
