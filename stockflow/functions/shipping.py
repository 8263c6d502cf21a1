"""Making Python code that runs on executors available there.

Functions that Spark runs in Python workers (pandas UDFs, mapInPandas and stateful
stream functions) are pickled by value, so executors need only PySpark installed,
not this package.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
