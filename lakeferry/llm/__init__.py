"""Operators that prepare text corpora for training language models.

Each operator takes a DataFrame of documents and, unless documented otherwise, returns the same rows with
its output columns added. An output column overwrites an input column of the same name; no other name
collisions are possible. `queries` applies each operator to the tables in a data directory.
"""

from lakeferry.session import register_module_by_value

register_module_by_value(__name__)
