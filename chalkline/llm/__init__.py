"""Text corpus preparation for language model training: extraction, filtering and tokenisation.

Nothing else in Chalkline depends on this package. Document operators read the ``text`` column and,
where needed, ``doc_id``. Null text is always treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with task closures so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
