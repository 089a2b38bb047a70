"""Corpus operators configured with production settings and applied to the full tables in a data directory."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    element_at,
    expr,
    length,
    lit,
    lower,
    lpad,
    when,
)

from tremorgrid.llm.corpus import prepare_for_arrow_udfs, held_out
from tremorgrid.llm.domains import fit_domain_model
from tremorgrid.llm.exact_dedup import find_exact_duplicates
from tremorgrid.llm.language_id import identify_languages, fit_language_model
from tremorgrid.llm.license_scan import scan_licenses
from tremorgrid.llm.line_templates import drop_template_lines, template_line_report
from tremorgrid.llm.mixing import Mixture, fit_mixture, resample
from tremorgrid.llm.neighbours import build_index, search
from tremorgrid.llm.packing import bucket_pieces, decompose
from tremorgrid.llm.simhash import find_near_duplicate_clusters
from tremorgrid.llm.substring_dedup import PASSAGE_WORDS, remove_repeated_substrings
from tremorgrid.llm.toxicity import train_toxicity_model, score_toxicity
from tremorgrid.llm.url_filter import classify_urls
from tremorgrid.llm.url_rules import (
    compile_pattern_rules,
    compile_site_rules,
    standard_patterns,
)
from tremorgrid.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
LOW_QUALITY = "low_quality"
OTHER_LANGUAGES = "other"
DOMAIN_WEIGHTS = {"en": 0.40, "de": 0.20, "fr": 0.20, "es": 0.15, LOW_QUALITY: 0.05}
# Block and allow rules by host and path. These take precedence over the standard patterns.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing tokenizer. The directory defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_language_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit a domain mixture that targets ``DOMAIN_WEIGHTS``.

    A labelled document's domain is its ``lang``, or ``LOW_QUALITY`` if its ``quality`` is 0. Languages without a
    weight are grouped into a single domain, which keeps its original proportion.
    """
    language_group = when(
        ~col("lang").isin(*DOMAIN_WEIGHTS), OTHER_LANGUAGES
    ).otherwise(col("lang"))
    languages = documents.select("doc_id", language_group.alias("lang")).distinct()
    labelled = labels.select("doc_id", "quality").join(
        languages.hint("merge"), "doc_id"
    )
    domain = when(col("quality") == 1, col("lang")).when(
        col("quality") == 0, LOW_QUALITY
    )
    return fit_mixture(
        documents,
        fit_domain_model(documents, labelled.withColumn("domain", domain)),
        DOMAIN_WEIGHTS,
    )


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, domain posteriors, sampling rate and copy count in the target mixture.

    ``domain`` is the most probable domain, with ties broken alphabetically.
    """
    mixture = quality_language_mixture(
        prepare_for_arrow_udfs(read(spark, data_dir, "documents")),
        read(spark, data_dir, "labels"),
    )
    domain_names = array(*map(lit, mixture.wanted))
    return mixture.rates.select(
        "doc.doc_id",
        "n_tokens",
        element_at(
            domain_names, expr("int(array_position(posteriors, array_max(posteriors)))")
        ).alias("domain"),
        arrays_zip(
            domain_names.alias("domain"), col("posteriors").alias("probability")
        ).alias("posteriors"),
        "rate",
        "copies",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each domain has its target proportion of tokens."""
    documents = prepare_for_arrow_udfs(read(spark, data_dir, "documents"))
    return resample(
        documents, quality_language_mixture(documents, read(spark, data_dir, "labels"))
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document chunk with its assigned sequence and batch, and a checksum in place of its token ids."""
    chunks = decompose(
        prepare_for_arrow_udfs(read(spark, data_dir, "documents")),
        resolve_tokenizer_path(tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return bucket_pieces(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, match positions for the three base phrases, and highest confidence."""

    def build_labels_expr(detections_col: str) -> str:
        return f"array_join(array_sort(array_distinct({detections_col}.label)), ',')"

    scanned = scan_licenses(prepare_for_arrow_udfs(read(spark, data_dir, "documents")))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection.pinned)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{build_labels_expr('base')} AS base_labels",
        f"{build_labels_expr('detections')} AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report each document's removed spans and remaining text.

    The digest covers the raw remaining bytes. In ``kept_text``, a partially removed character becomes U+FFFD.
    The last columns report passages of over 50 words shared with another document, even those under 400 bytes.
    """
    documents = prepare_for_arrow_udfs(read(spark, data_dir, "documents"))
    return remove_repeated_substrings(
        documents, passage_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_removed / greatest(n_bytes, 1) AS removed_share",
        "spans AS removed_spans",
        "make_valid_utf8(string(kept)) AS kept_text",
        "size(passages) > 0 AS has_repeated_passage",
        "aggregate(passages, 0L, (total, span) -> total + span.end - span.start) AS n_repeated_words",
        "passages AS repeated_passages",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of held-out documents are excluded from training."""
    documents = prepare_for_arrow_udfs(read(spark, data_dir, "documents"))
    model = train_toxicity_model(
        documents, read(spark, data_dir, "labels").where(~held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, in which the largest id is the one to keep."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its cluster (Hamming radius 3)."""
    clusters = find_near_duplicate_clusters(
        prepare_for_arrow_udfs(read(spark, data_dir, "documents"))
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.where("vec_id % 100 = 0"), k=10)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents, and report the removed lines per document."""
    return template_line_report(
        prepare_for_arrow_udfs(read(spark, data_dir, "documents"))
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with their text cleaned as in :func:`line_dedup` and ``n_chars`` recomputed."""
    cleaned = drop_template_lines(
        prepare_for_arrow_udfs(read(spark, data_dir, "documents"))
    )
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language set. Held-out documents are excluded from training."""
    documents = prepare_for_arrow_udfs(read(spark, data_dir, "documents"))
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "languages")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its site ``rule``, falling back to a standard ``pattern``. Unmatched pages are allowed."""

    def create_df(rows: list[tuple], *column_names: str) -> DataFrame:
        return spark.createDataFrame(pa.table(list(zip(*rows)), column_names))

    site_rules = compile_site_rules(create_df(SITE_RULES, "host", "path", "verdict"))
    pattern_rules = compile_pattern_rules(
        create_df(standard_patterns(), "pattern", "verdict", "category")
    )
    return classify_urls(
        read(spark, data_dir, "pages"), site_rules.unionByName(pattern_rules)
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "if(category = 'site', rule, NULL) AS rule",
        "verdict",
        "if(category = 'site', NULL, rule) AS pattern",
        "category",
    )
