"""Corpus operators for language-model training data.

Each module holds one operator; ``corpus_queries`` applies them to the tables
of a data folder. Text columns may hold nulls, which count as empty texts.
Operators that keep one row per document never merge documents that share an
id. The Python code that runs inside tasks is sent with them, so executors
need numpy, pyarrow and the named tokenizer libraries, but not this package.
"""

import sys

from geoharmony.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
