"""Tillhouse: a Spark data warehouse for an online shop.

Files from the shop's source systems are validated, cast and loaded into tables that feed data marts, audits,
reports, streaming jobs and models. Run ``python -m tillhouse list`` to see all jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
