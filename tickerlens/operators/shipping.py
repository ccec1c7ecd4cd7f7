"""Ship this package's code inside the Python functions Spark sends to executors.

Grouped model training runs library functions inside Python tasks. Registering the package with Spark's cloudpickle makes those
functions travel by value, so executors need no installed copy of the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["tickerlens"])
        _done = True
