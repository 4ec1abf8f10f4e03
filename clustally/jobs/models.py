"""K-means model persistence and resumable training."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from clustally.operators.kmeans.lloyd import StoppingCriteria, iterate_lloyd, measure
from clustally.operators.kmeans.model import KMeansModel
from clustally.operators.kmeans.passes import cached_points
from clustally.operators.kmeans.selection import SweepResult, compute_model_silhouettes
from clustally.operators.points.centers import Centers
from clustally.sources.formats import write_clustered_points
from clustally.sources.journal import Journal
from clustally.sources.store import TableStore


def save_model(
    spark: SparkSession,
    model: KMeansModel,
    folder: str,
    assignments: DataFrame | None = None,
) -> TableStore:
    """Save a model and its optional ``assignments`` table in a single commit."""
    store = TableStore(spark, folder)
    store.drop("assignments")
    if assignments is not None:
        store.append("assignments", assignments)
    store.state["model"] = model.to_record()
    store.commit()
    return store


def save_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the table ``name`` with ``df`` and return the stored rows."""
    store = TableStore(df.sparkSession, folder)
    saved_df = store.replace(name, df)
    store.commit()
    return saved_df


def save_clustering(assignments: DataFrame, folder: str) -> DataFrame:
    """Save points and their ``center_id`` to the ``assignments`` table and return the stored rows.

    Also exports them as clustered-point files to a new directory, whose path is recorded under the
    ``files`` state key.
    """
    store = TableStore(assignments.sparkSession, folder)
    saved_df = store.replace("assignments", assignments)
    store.state["files"] = f"{folder}/files-{uuid.uuid4().hex}"
    write_clustered_points(saved_df, store.state["files"], label_col="center_id")
    store.commit()
    return saved_df


def load_model(spark: SparkSession, folder: str) -> KMeansModel:
    """Load the most recently saved model from ``folder``."""
    state = TableStore(spark, folder).state
    if "model" not in state:
        raise FileNotFoundError(f"no model is saved in {folder}")
    return KMeansModel.from_record(state["model"])


def resumable_fit(
    points: DataFrame, start: Centers, stop: StoppingCriteria, folder: str
) -> KMeansModel:
    """Run Lloyd's algorithm from ``start``, checkpointing each iteration's centers and error.

    A later call with the same ``folder`` resumes from the last checkpoint.
    """
    journal = _open_run_journal(points.sparkSession, folder, start, stop)
    with cached_points(points) as point_set:
        if "model" in (last_record := journal.last()):
            model = KMeansModel.from_record(last_record["model"])
        else:
            model = measure(point_set, {0: start})[0]
            journal.append({"model": model.to_record()})
        for _, model in iterate_lloyd(point_set, {0: model}, stop):
            journal.append({"model": model.to_record()})
    return model


def resumable_sweep(
    points: DataFrame,
    centers: Centers,
    ks: Iterable[int],
    stop: StoppingCriteria,
    folder: str,
) -> list[SweepResult]:
    """Fit and score a model for each of ``ks``, initialized from the first k ``centers``.

    Values of k above ``len(centers)`` are skipped. Each model is checkpointed after fitting and
    again after scoring. A later call with the same ``folder`` computes only the missing results.
    """
    ks = [k for k in ks if k <= len(centers)]
    journal = _open_run_journal(points.sparkSession, folder, centers, stop)
    checkpoints = {record["k"]: record for record in journal if "k" in record}

    def save_checkpoint(k: int, **fields: object) -> None:
        checkpoints[k] = checkpoints.get(k, {"k": k}) | fields
        journal.append(checkpoints[k])

    with cached_points(points) as point_set:
        unfitted = measure(
            point_set, {k: centers.first(k) for k in ks if k not in checkpoints}
        )
        for k, model in chain(
            unfitted.items(), iterate_lloyd(point_set, unfitted, stop)
        ):
            if stop.is_met(model):
                save_checkpoint(k, model=model.to_record())
        models = {k: KMeansModel.from_record(checkpoints[k]["model"]) for k in ks}
        unscored = {
            k: model
            for k, model in models.items()
            if "silhouette" not in checkpoints[k]
        }
        for k, silhouette in compute_model_silhouettes(point_set, unscored).items():
            save_checkpoint(k, silhouette=silhouette)
    return [SweepResult(k, models[k], checkpoints[k]["silhouette"]) for k in ks]


def _open_run_journal(
    spark: SparkSession, folder: str, start: Centers, stop: StoppingCriteria
) -> Journal:
    """Open a journal whose first record holds the settings, so only a matching run can resume."""
    settings = json.loads(json.dumps({"start": start.pairs(), "stop": asdict(stop)}))
    journal = Journal(spark, folder)
    if not journal:
        journal.append(settings)
    elif next(iter(journal)) != settings:
        raise ValueError(
            f"{folder} holds a run with other centres or another stopping rule"
        )
    return journal
