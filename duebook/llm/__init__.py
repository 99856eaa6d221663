"""Text corpus preparation for language-model training: filtering, deduplication, scanning and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text``. They treat null text as empty and ignore other columns
unless specified, so additional columns may have any name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
