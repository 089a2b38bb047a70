"""Jobs and queries, organised by domain.

Each module provides up to three kinds of function:

* transformations, which take and return DataFrames;
* jobs named ``run_...``, which take paths, write their tables and log a report;
* queries, which take a session and a directory of input tables. Queries that write output also take an
  ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Published(NamedTuple):
    """A job's main result and the names of the published tables it wrote."""

    rows: DataFrame
    tables: tuple[str, ...]
