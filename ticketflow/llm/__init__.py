"""Operators that turn a raw document table into training data.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``); :mod:`ticketflow.llm.queries` applies them to
the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
