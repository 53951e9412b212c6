"""Results paired with their evaluation metrics."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakedeps.sources.folders import Folder

log = logging.getLogger(__name__)


class ResultWithMetrics(NamedTuple):
    """The output of a model or heuristic and its evaluation metrics. A metric is None if it cannot be computed."""

    rows: DataFrame
    metrics: dict[str, float | None]

    def report(self, title: str, folder: str) -> DataFrame:
        """Log the metrics and append them to ``<folder>/metrics`` as one JSON file per run.

        Returns the rows with the non-null metrics attached as metadata on the first column.
        """
        log.info("%s: %s", title, self.metrics)
        Folder(self.rows.sparkSession, f"{folder}/metrics").append_record(self.metrics)
        non_null_metrics = {
            name: value for name, value in self.metrics.items() if value is not None
        }
        return self.rows.withMetadata(self.rows.columns[0], non_null_metrics)
