"""Spark jobs that turn landed quotes, news feeds and filings into keyed tables and reports."""

import sys

from pyspark import cloudpickle

from tickerloom.lake import Lake
from tickerloom.schemas import TableSpec
from tickerloom.session import build_session

__all__ = ["Lake", "TableSpec", "build_session"]

# Pickle the Python helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
