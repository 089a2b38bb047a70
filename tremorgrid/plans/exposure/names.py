"""Normalize province name variants to a canonical join key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tremorgrid.execution import new_scratch_path
from tremorgrid.functions.text import normalize_name, trim_whitespace
from tremorgrid.operators.joins import Lookup, union_all
from tremorgrid.reporting import quarantine_findings
from tremorgrid.sources.sinks import write_table
from tremorgrid.sources.tables import load

TABLES_WITH_PROVINCE_NAMES = ("provinces", "population", "building_stock", "insurance")


def with_province_key(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``province_key`` (the normalized ``il`` with aliases resolved) and a ``via_alias`` flag."""
    canonical_names = aliases.groupBy(normalize_name("spelling").alias("_folded")).agg(
        F.min(normalize_name("il")).alias("_proper")
    )
    joined = Lookup(canonical_names, aliases.count()).join(
        df.withColumn("_folded", normalize_name("il")), ["_folded"], "left"
    )
    return joined.selectExpr(
        *df.columns,
        "coalesce(_proper, _folded) AS province_key",
        "_proper IS NOT NULL AS via_alias",
    )


def sum_by_province(df: DataFrame, aliases: DataFrame, **exprs: str) -> DataFrame:
    """Sum each SQL expression by ``province_key``, pre-aggregating by raw name so fewer rows need normalizing."""
    partial_sums = df.groupBy("il").agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()]
    )
    return (
        with_province_key(partial_sums, aliases)
        .groupBy("province_key")
        .agg(*[F.sum(name).alias(name) for name in exprs])
    )


def build_name_crosswalk(
    tables: Mapping[str, DataFrame], provinces: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Map each table's province spellings to a province key and boundary layer name (null if unmatched)."""
    names = union_all(
        df.select(lit(table_name).alias("source_table"), "il")
        for table_name, df in tables.items()
    )
    spellings = names.groupBy("source_table", "il").agg(F.expr("count(*) AS row_count"))
    boundaries = (
        with_province_key(provinces, aliases)
        .groupBy("province_key")
        .agg(F.min(trim_whitespace("il")).alias("il_adi"))
    )
    keyed = with_province_key(spellings, aliases)
    return keyed.join(boundaries, "province_key", "left").select(
        *keyed.columns, "il_adi"
    )


def province_name_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table from province spellings to keys, and warn about spellings with no matching boundary."""
    tables = {name: load(spark, data_dir, name) for name in TABLES_WITH_PROVINCE_NAMES}
    crosswalk = build_name_crosswalk(
        tables, tables["provinces"], load(spark, data_dir, "province_aliases")
    )
    output_dir = output_dir or new_scratch_path(spark, "names")
    stored = write_table(crosswalk, f"{output_dir}/crosswalk")
    unmatched = stored.where("il_adi IS NULL").drop("il_adi")
    quarantine_findings(
        "spellings match no boundary",
        unmatched,
        f"{output_dir}/unmatched_spellings",
        desc("row_count"),
    )
    return stored
