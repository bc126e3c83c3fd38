"""Dry-run a load of plain exports without modifying the store or its metadata."""

import logging

from pyspark.sql import DataFrame

from shoptally.operators.csv_exports import file_headers, refused_files
from shoptally.reports.quality import line_outcomes
from shoptally.sources.deliveries import export_lines
from shoptally.sources.scratch import materialize

log = logging.getLogger(__name__)


def preview_exports(stored_events: DataFrame, path: str) -> DataFrame:
    """Return ``line_outcomes`` for an export file, folder or glob, warning on each rejected file."""
    with export_lines(stored_events.sparkSession, path) as lines:
        for file in refused_files(file_headers(lines)).toLocalIterator():
            log.warning(
                "%s would be refused for its header %.200r", file.file_name, file.header
            )
        return materialize(line_outcomes(stored_events, lines))
