"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``; see ``corpus.select_texts`` for
how irregular rows are handled. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
