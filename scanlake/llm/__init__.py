"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators treat null text as
empty, never truncate long text, and return an empty result for empty input. A *word* is a run of
characters other than ASCII whitespace. Output columns overwrite input columns of the same name;
other input columns never affect an operator, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
