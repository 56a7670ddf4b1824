"""Operators that prepare text for training language models: deduplication,
decontamination, quality and secret scans, scoring, tokenising and packing."""

import sys

from pyspark import cloudpickle

# Executors need not have this package installed: functions that run inside tasks
# travel to them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
