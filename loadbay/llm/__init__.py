"""Prepare a text corpus for training a language model: filter, deduplicate, mix and pack it.

Documents are rows with a bigint `doc_id` and a `text`. Null text is treated as empty, text is never
truncated, and empty input produces empty output. Operators read only the columns they specify, so
extra columns never collide with their internal ones. Operators that filter or upsample documents
return the rows unchanged.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
