"""Report job metrics and data quality findings through the ``tremorgrid`` logger."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import left, lit

from tremorgrid.sources.sinks import write_table

log = logging.getLogger("tremorgrid")

_MAX_DISPLAY_CHARS = 200


def log_metrics(title: str, metrics_df: DataFrame) -> Row:
    """Log a single-row DataFrame as a list of named metrics, and return the row."""
    row = metrics_df.first()
    log.info(
        "%s\n%s",
        title,
        "\n".join(
            f"  {name}: {_format_value(value)}" for name, value in row.asDict().items()
        ),
    )
    return row


def log_head(
    title: str, df: DataFrame, max_rows: int = 20, level: int = logging.INFO
) -> None:
    """Log the first ``max_rows`` rows as a table. Log nothing if the DataFrame is empty."""
    head = [
        [_format_value(value) for value in row] for row in df.limit(max_rows).collect()
    ]
    if head:
        log.log(
            level,
            "%s\n%s",
            title,
            pd.DataFrame(head, columns=df.columns).to_string(index=False),
        )


def quarantine_findings(
    description: str, findings: DataFrame, path: str, *order_by: Column | str
) -> int:
    """Write all findings to Parquet, log a warning with the count and top rows by ``order_by``, and return the count."""
    stored_df = write_table(findings, path)
    count = stored_df.count()
    if count:
        title = f"{count} {description}, all stored in {path}. They begin with:"
        truncated_cols = {
            name: left(name, lit(_MAX_DISPLAY_CHARS))
            for name, dtype in stored_df.dtypes
            if dtype == "string"
        }
        log_head(
            title,
            stored_df.withColumns(truncated_cols).orderBy(*order_by),
            level=logging.WARNING,
        )
    return count


def _format_value(value: object) -> object:
    # Spark returns collected timestamps in the driver's local time zone.
    return (
        f"{value.astimezone(UTC):%Y-%m-%d %H:%M:%S}"
        if isinstance(value, datetime)
        else value
    )
