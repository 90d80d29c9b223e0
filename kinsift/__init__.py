"""Load rare-disease family cohorts into Parquet and filter them for candidate variants on Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
