"""Capture a block's plans and stage metrics from Spark's status stores, including eager stages."""

from contextlib import contextmanager
from itertools import takewhile


@contextmanager
def executed_plans(spark):
    """Yield a list, populated on exit with the final plan text of each execution in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    baseline_id = get_latest_execution_id()
    yield plans
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        if status_store.execution(execution_id).isDefined():
            nodes = status_store.planGraph(execution_id).allNodes()
            plans.append("\n".join(nodes.apply(i).desc() for i in range(nodes.size())))


def track_rows_read(spark):
    """Track input records per stage, in a list populated when the ``with`` block exits."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_rows_shuffled(spark):
    """Track shuffle write records per stage, in a list populated when the ``with`` block exits."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_bytes_shuffled(spark):
    """Track shuffle write bytes per stage, in a list populated when the ``with`` block exits."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteBytes())


@contextmanager
def _track_stage_metric(spark, count):
    sc, counts = spark.sparkContext, []
    no_quantiles = sc._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
        )
        return (stages.apply(index) for index in range(stages.size()))

    baseline_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield counts
    new_stages = takewhile(
        lambda stage: stage.stageId() > baseline_id, iter_stages_newest_first()
    )
    counts += map(count, new_stages)
