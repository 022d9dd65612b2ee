"""Preparation of text corpora for language-model training, as Spark jobs over document tables."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so that a cluster needs
# only the libraries they use, not an installed copy of the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
