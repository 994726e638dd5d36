"""Entiloom keeps an entity store in sync with relational sources using Spark.

An entity is identified by ``(subtype, canonical_name)`` and described by a JSON *context*
document. The main entry point is :func:`entiloom.jobs.run.run_feed`; see the README for an overview.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so the package does not need to be installed
# on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
