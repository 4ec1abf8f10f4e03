"""Fault injection for recovery tests: crashes around journal writes, and executor loss."""

from contextlib import contextmanager
from itertools import count

import pytest

from clustally.sources.journal import Journal


@contextmanager
def stopped_at_record(number, after_writing=False):
    """Inject a failure at the ``number``-th journal append (1-based); expect the block to raise."""
    original_append = Journal.append
    call_counter = count(1)

    def append_or_fail(journal, record):
        should_fail = next(call_counter) == number
        if after_writing or not should_fail:
            original_append(journal, record)
        if should_fail:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Journal, "append", append_or_fail)
        yield


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop cached blocks, as Spark does on executor loss."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
