"""Let Python workers run this package's functions without installing it.

Functions handed to ``applyInPandas`` or ``mapInPandas`` are normally pickled
by reference, so every executor would need the package on its path.  Modules
registered here are pickled by value instead; they only import numpy and
pandas at module level.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
