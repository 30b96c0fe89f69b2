"""Operators for building language-model training sets: deduplication, mixing, scoring, search and encoding.

Functions of this subpackage that run inside tasks are shipped to Python
workers by value, so executors need no installed copy.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
