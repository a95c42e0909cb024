"""Text jobs for preparing language-model training data.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions
plus, where it reads whole tables, a job taking ``(spark, data_dir)``.

Functions that run inside tasks travel with the job, so executors need numpy,
pandas and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
