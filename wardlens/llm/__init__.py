"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
its docstring says otherwise:

* null text is treated as an empty string, and text is never truncated;
* ``doc_id`` may be duplicated or null, and nulls sort last;
* other columns pass through, unless an output column of the same name overwrites them;
* empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
