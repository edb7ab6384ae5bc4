"""Operations that prepare a text corpus for training a language model.

Every operator takes a DataFrame of documents (an id column and a text column, any other
columns are ignored) and returns a DataFrame. Functions that run inside Python workers
travel with the tasks, so executors need only numpy, pyarrow and the libraries an operator
names, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
