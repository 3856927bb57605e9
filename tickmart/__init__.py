"""tickmart: a Spark-native price-history warehouse for a game market.

Raw JSON item catalogs and five-minute price snapshots are flattened into typed
rows, the catalog is versioned in a type-2 slowly changing dimension, prices are
appended to an insert-only fact table, and marts, checks and streams run on top.
Every operator is a function from DataFrames to DataFrames; only the sinks, the
pipelines and the streams write data.
"""

import sys

from pyspark import cloudpickle

# Python UDFs of this package travel to executors with their code, so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
