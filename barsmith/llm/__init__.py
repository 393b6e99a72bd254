"""Operators that prepare text corpora for language-model training.

Functions of this subpackage travel to the executors with the job that uses them, so executors
need PySpark, NumPy and Arrow but no copy of the package.
"""

from barsmith.session import ship_by_value

ship_by_value(__name__)
