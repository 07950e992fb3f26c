"""Deterministic train/test split and storage of model evaluation metrics."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

from semestra.sources.namespace import Namespace
from semestra.sources.tables import create_small_df

NUM_FOLDS = 5
METRICS_SCHEMA = "figure string, value double, model_path string"

log = logging.getLogger(__name__)


def held_out(id_column: str) -> Column:
    """Flag one in five IDs as held out from training. All IDs are still scored."""
    return (col(id_column) % NUM_FOLDS == 0).alias("held_out")


def report(
    target: Namespace,
    model_name: str,
    metrics: Mapping[str, float | None],
    model_path: str | None = None,
) -> None:
    """Log a model's metrics and write them to the ``<model_name>_quality`` table.

    Passing ``model_path`` registers that saved model as the current version for this name.
    """
    log.info("quality of %s: %s", model_name, metrics)
    rows = [
        (name, None if v is None else float(v), model_path)
        for name, v in metrics.items()
    ]
    target.publish(
        replace={
            f"{model_name}_quality": create_small_df(target.spark, rows, METRICS_SCHEMA)
        }
    )


def get_latest_model_path(target: Namespace, model_name: str) -> str:
    """Return the path of the most recently reported model with this name."""
    return target.read(f"{model_name}_quality").first().model_path
