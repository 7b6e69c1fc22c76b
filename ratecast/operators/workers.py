"""Python worker warm-up for workloads with many short tasks on large arrays."""

import gc
import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MALLOC_WARMUP_BYTES = 31 << 20


def warm_up_worker() -> None:
    """Reduce garbage collection and memory allocation overhead, which can exceed a task's compute time.

    The worker runs garbage collection after each task, which is slow unless its loaded modules are frozen. Also, glibc
    requests new pages from the OS for every temporary array until a larger allocation has been freed. After that, it
    retains up to twice that size for reuse.
    """
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.collect()
        gc.freeze()
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)
