"""The common model result type and the table that stores evaluation metrics."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, current_timestamp, inline, lit, struct

from shoptally.sources.scratch import get_checkpoint_dir
from shoptally.sources.tables import JSON_LINES, Table

log = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """Raised when training reaches the iteration limit."""


class QualityLog(Table):
    """A row for each measure of each evaluation, by default in the session's shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        columns = {"model": "string", "evaluated_at": "timestamp", "measure": "string"}
        columns |= {"value": "double", "run": "string"}
        path = path or f"{get_checkpoint_dir(spark)}/shoptally-model-quality"
        super().__init__(spark, path, columns, ["run"], JSON_LINES)

    def enter(self, model_name: str, metrics: dict[str, float | None]) -> None:
        metric_structs = (
            struct(
                lit(metric).alias("measure"), lit(value).cast("double").alias("value")
            )
            for metric, value in metrics.items()
        )
        metric_rows = self.spark.range(1, numPartitions=1).select(
            lit(model_name).alias("model"),
            current_timestamp().alias("evaluated_at"),
            inline(array(*metric_structs)),
        )
        self.replace_partition([uuid.uuid4().hex], metric_rows)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and its evaluation metrics on held-out events."""

    name: str
    predictions: DataFrame
    quality: dict[str, float | None]

    def report(self, path: str | None = None) -> DataFrame:
        """Append the metrics to the ``QualityLog`` at ``path`` and return the predictions."""
        table = QualityLog(self.predictions.sparkSession, path)
        table.enter(self.name, self.quality)
        log.info(
            "%s on held-out events: %s; see %s", self.name, self.quality, table.path
        )
        return self.predictions
