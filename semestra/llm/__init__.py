"""Corpus preprocessing for language-model training: scoring, filtering, deduplication and encoding.

Nothing else in the library depends on this package. It is pickled by value and shipped with each
job, so executors need numpy, pyarrow, xxhash and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
