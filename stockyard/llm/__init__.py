"""Text preparation for language model training: filtering, deduplication, formatting, packing and sharding.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and null ids sort last;
- each text is loaded in full, so task memory must be several times the size of the longest one;
- empty input produces an empty result with the usual schema;
- extra columns may have any name. Operators that return documents pass them through, overwriting any
  whose name collides with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
