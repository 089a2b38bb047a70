"""Load a GeoJSON province boundary layer of any resolution into the table used by the queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tremorgrid.plans import Published
from tremorgrid.reporting import log_metrics
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import read_provinces, table_path


def run_layer_load(
    spark: SparkSession, layer_path: str, output_dir: str, name_property: str = "NAME_1"
) -> Published:
    """Load GeoJSON boundaries into ``provinces.parquet``, merging features with the same name.

    Large layers are read in parallel. Invalid features are quarantined in ``unusable_features``. A layer with no
    valid features does not overwrite the existing table.
    """
    layer_df = read_provinces(
        spark, layer_path, name_property, f"{output_dir}/unusable_features"
    )
    provinces_df = write_table(layer_df, table_path(output_dir, "provinces"))
    metric_exprs = (
        "count(*) AS provinces",
        "sum(size(rings)) AS rings",
        "sum(size(flatten(rings))) AS vertices",
    )
    log_metrics("Boundary layer", layer_df.selectExpr(*metric_exprs))
    return Published(provinces_df, ("provinces",))
