"""Operators for preparing language-model training text.

Functions that run inside Spark's Python workers are shipped by value, so executors need
numpy and pyarrow but not this package.
"""

from kiln.runtime import ship_by_value

ship_by_value(__name__)
