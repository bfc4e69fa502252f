"""Text corpus preprocessing for language model training.

Every operator takes and returns DataFrames. Operators named `with_...`, `drop_...` or `remove_...`
preserve the other input columns and overwrite any that share a name with an output column. The
rest return reports with their own schemas. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
