"""Operators that prepare large text collections for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to
the landed tables. Python code that runs inside Spark tasks is pickled by value,
so executors need only NumPy, pandas, PyArrow and the hashing and tokenising
libraries, not this package.
"""

import sys

from churnkit.functions import ship_by_value

ship_by_value(sys.modules[__name__])
