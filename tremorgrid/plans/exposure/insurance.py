"""Insurance gap analysis: uninsured dwellings and expected earthquake claims for insured dwellings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr, inline, lit, struct, try_divide

from tremorgrid.execution import run_concurrently, materialize, new_scratch_path
from tremorgrid.functions.numbers import (
    is_finite_sql,
    round_half_even,
    round_near_half_even,
    nullify_non_finite,
)
from tremorgrid.operators.ranking import top_rows
from tremorgrid.plans import Published
from tremorgrid.plans.exposure.names import sum_by_province, with_province_key
from tremorgrid.reporting import log_metrics, quarantine_findings
from tremorgrid.sources.sinks import publish_csv, write_csv
from tremorgrid.sources.tables import load, read_areas, table_path

GAP_SCORE_SQL = "(1 - penetrasyon_oran) * 10"
EXPECTED_CLAIMS_SQL = "polife_sayisi * penetrasyon_oran * ort_tazminat_tl"

# Risk band thresholds as (high, medium): penetration below the threshold, or gap score at or above it.
LOW_PENETRATION, MODEST_PENETRATION = 0.25, 0.35
WIDE_GAP, NOTABLE_GAP = 8.0, 7.0
# Published nationwide share of insured dwellings.
NATIONAL_PENETRATION = 0.38


def with_gap_scores(insurance: DataFrame) -> DataFrame:
    """Add the gap score (0 for full coverage, 10 for none) and expected annual claims to each row."""
    return nullify_non_finite(insurance).withColumns(
        {
            "sigorta_acigi_skoru": round_half_even(GAP_SCORE_SQL),
            "beklenen_yillik_tazminat": round_half_even(EXPECTED_CLAIMS_SQL, 0),
        }
    )


def build_gap_chart_data(
    insurance: DataFrame, penetration_limit: int = 25, gap_limit: int = 20
) -> DataFrame:
    """Build the 'penetration' and 'gap' chart data, ranked worst first and labelled with risk bands."""
    valid_df = insurance.where(is_finite_sql("penetrasyon_oran")).select(
        "area_id", "penetrasyon_oran", "il"
    )
    ratios = valid_df.selectExpr("*", "penetrasyon_oran AS metric")
    lowest_ratios = top_rows(ratios, ["metric", *valid_df.columns], penetration_limit)
    largest_gaps = top_rows(
        valid_df.withColumn("metric", round_half_even(GAP_SCORE_SQL)),
        [desc("metric"), *valid_df.columns],
        gap_limit,
    )

    def build_chart_rows(
        chart_name: str, ranked: DataFrame, high_condition: str, medium_condition: str
    ) -> DataFrame:
        return ranked.selectExpr(
            f"'{chart_name}' AS chart",
            "rank_no",
            "area_id",
            "il",
            "metric",
            f"CASE WHEN metric {high_condition} THEN 'high' WHEN metric {medium_condition} THEN 'medium' ELSE 'low' END AS band",
            "concat('%', try_cast(penetrasyon_oran * 100 AS bigint)) AS percent_label",
        )

    penetration_chart = build_chart_rows(
        "penetration",
        lowest_ratios,
        f"< {LOW_PENETRATION}D",
        f"< {MODEST_PENETRATION}D",
    )
    return penetration_chart.unionByName(
        build_chart_rows("gap", largest_gaps, f">= {WIDE_GAP}D", f">= {NOTABLE_GAP}D")
    )


def summarize_coverage(insurance: DataFrame) -> DataFrame:
    """Return one row with the least and most insured areas, mean penetration, and raw and deduplicated policy totals."""
    deduplicated = (
        nullify_non_finite(insurance)
        .groupBy(*insurance.columns)
        .agg(expr("count(*) AS copies"))
    )
    non_null_filter = "FILTER (WHERE penetrasyon_oran IS NOT NULL)"
    metrics = deduplicated.selectExpr(
        f"min((penetrasyon_oran AS ratio, area_id AS area, il)) {non_null_filter} AS lowest",
        f"min((-penetrasyon_oran AS descending, area_id AS area, il, penetrasyon_oran AS ratio)) {non_null_filter} AS highest",
        f"sum(penetrasyon_oran * copies) / sum(copies) {non_null_filter} AS mean_ratio",
        "coalesce(sum(polife_sayisi * copies), 0) AS total_policies",
        "coalesce(sum(polife_sayisi), 0) AS distinct_policies",
    )
    min_max_exprs = [
        f"{extreme}.{field} AS {extreme}_{field}"
        for extreme in ("lowest", "highest")
        for field in ("area", "il", "ratio")
    ]
    return metrics.selectExpr(*min_max_exprs, *metrics.columns[2:])


def repeated_areas(insurance: DataFrame) -> DataFrame:
    """The areas that are listed more than once, and how often."""
    return (
        insurance.groupBy("area_id").agg(expr("count(*) AS listed")).where("listed > 1")
    )


def build_penetration_benchmarks(insurance: DataFrame) -> DataFrame:
    """Return the penetration chart's 'published' and 'mean' reference lines as ``benchmark`` and ``line_ratio``."""
    benchmarks = nullify_non_finite(insurance).selectExpr(
        f"{NATIONAL_PENETRATION}D AS published", "avg(penetrasyon_oran) AS mean"
    )
    return benchmarks.unpivot([], benchmarks.columns, "benchmark", "line_ratio")


def province_insurance(insurance: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute coverage, gap score and expected claims per province. Penetration is total policies / total dwellings."""
    totals = sum_by_province(
        _filter_known_dwelling_counts(insurance),
        aliases,
        polife_sayisi="polife_sayisi",
        dwellings="polife_sayisi / penetrasyon_oran",
        payments="double(polife_sayisi) * ort_tazminat_tl",
        paid_policies="nvl2(ort_tazminat_tl, polife_sayisi, NULL)",
    )
    metrics = totals.selectExpr(
        "province_key",
        "polife_sayisi",
        "polife_sayisi / dwellings AS penetrasyon_oran",
        "payments / paid_policies AS ort_tazminat_tl",
    )
    return metrics.withColumns(
        {
            "sigorta_acigi_skoru": round_near_half_even(GAP_SCORE_SQL),
            "beklenen_yillik_tazminat": expr(EXPECTED_CLAIMS_SQL),
        }
    )


def compute_policy_shortfall(
    insurance: DataFrame, aliases: DataFrame, benchmarks: Mapping[str, float | None]
) -> DataFrame:
    """Count the areas below each benchmark and the additional policies needed to reach it, per province.

    Areas above a benchmark do not offset the shortfall. ``national_share`` is the province's share of the total shortfall.
    """
    benchmark_structs = [
        struct(
            lit(name).alias("benchmark"), lit(ratio).cast("double").alias("line_ratio")
        )
        for name, ratio in benchmarks.items()
    ]
    area_benchmarks = with_province_key(
        _filter_known_dwelling_counts(insurance), aliases
    ).select("*", inline(array(*benchmark_structs)))
    below_benchmark_sql = "line_ratio - penetrasyon_oran > 1e-9"
    shortfall_sql = f"sum(polife_sayisi * (line_ratio / penetrasyon_oran - 1)) FILTER (WHERE {below_benchmark_sql})"
    group_keys = ["benchmark", "province_key", "line_ratio"]
    province_shortfalls = (
        area_benchmarks.groupBy(*group_keys, "area_id")
        .agg(expr(f"{shortfall_sql} AS lacking"))
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS areas"),
            expr("count(lacking) AS areas_below"),
            expr("coalesce(sum(lacking), 0) AS missing_policies"),
        )
    )
    national_shortfall = F.sum("missing_policies").over(Window.partitionBy("benchmark"))
    return province_shortfalls.withColumn(
        "national_share", try_divide("missing_policies", national_shortfall)
    )


def run_insurance_gap(
    spark: SparkSession, insurance_path: str, raw_dir: str, processed_dir: str
) -> Published:
    """Compute insurance gap scores and write the ``insurance`` CSV table to ``raw_dir`` and ``processed_dir``.

    Also writes ``insurance_charts``, ``insurance_lines`` and the Parquet table ``repeated_areas`` to ``processed_dir``.
    Malformed JSON goes to ``quarantine`` under ``raw_dir``. If that leaves no records, no output is overwritten.
    """
    insurance = read_areas(spark, insurance_path, "insurance", f"{raw_dir}/quarantine")
    sort_order = [desc("sigorta_acigi_skoru"), *insurance.columns]
    quarantine_args = (
        repeated_areas(insurance),
        f"{processed_dir}/repeated_areas",
        desc("listed"),
        "area_id",
    )
    scores, *_ = run_concurrently(
        spark,
        lambda: publish_csv(
            with_gap_scores(insurance),
            sort_order,
            f"{raw_dir}/insurance",
            f"{processed_dir}/insurance",
        ),
        lambda: write_csv(
            build_gap_chart_data(insurance), f"{processed_dir}/insurance_charts"
        ),
        lambda: write_csv(
            build_penetration_benchmarks(insurance), f"{processed_dir}/insurance_lines"
        ),
        lambda: quarantine_findings(
            "areas are listed more than once", *quarantine_args
        ),
        lambda: log_metrics("Insurance cover", summarize_coverage(insurance)),
    )
    return Published(scores, ("insurance",))


def insurance_gap_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the insurance table with a gap score and expected annual claims for each row."""
    output_dir = output_dir or new_scratch_path(spark, "insurance")
    path = table_path(data_dir, "insurance")
    return run_insurance_gap(
        spark, path, f"{output_dir}/raw", f"{output_dir}/processed"
    ).rows


def insurance_gap_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the lowest penetration rates and the largest insurance gaps."""
    return build_gap_chart_data(load(spark, data_dir, "insurance"))


def insurance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize earthquake coverage in one row, showing how much duplicate rows inflate the policy count."""
    return summarize_coverage(load(spark, data_dir, "insurance"))


def province_insurance_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish coverage, gap score and expected claims per province, computed from deduplicated rows."""
    scores = province_insurance(
        load(spark, data_dir, "insurance"), load(spark, data_dir, "province_aliases")
    )
    path = f"{output_dir or new_scratch_path(spark, 'insurance')}/province_insurance"
    return publish_csv(scores, [desc("sigorta_acigi_skoru"), "province_key"], path)


def penetration_shortfall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each province's policy shortfall against national and mean penetration, and write the chart data."""
    output_dir = output_dir or new_scratch_path(spark, "insurance")
    insurance = load(spark, data_dir, "insurance")
    benchmarks = materialize(build_penetration_benchmarks(insurance))
    write_csv(build_gap_chart_data(insurance), f"{output_dir}/insurance_charts")
    write_csv(benchmarks, f"{output_dir}/insurance_lines")
    return compute_policy_shortfall(
        insurance, load(spark, data_dir, "province_aliases"), dict(benchmarks.collect())
    )


def _filter_known_dwelling_counts(insurance: DataFrame) -> DataFrame:
    """Return distinct rows whose dwelling count can be derived from the policy count and penetration rate."""
    is_valid_sql = f"polife_sayisi > 0 AND penetrasyon_oran > 0 AND {is_finite_sql('penetrasyon_oran')}"
    return insurance.where(is_valid_sql).distinct()
