"""Corpus preparation for language model training: scoring, filtering, deduplication and data layout.

A corpus is a DataFrame with `doc_id` and `text` columns, plus `lang` and `source` for some operators. Operators read
only these columns, so extra columns never cause name conflicts. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
