"""From raw documents to training sequences: language filter, line dedup, near dedup, mixing and packing.

Each stage consumes the full output of the previous one. All but the last return the five columns of ``documents`` and
drop any other column. An empty input gives an empty result, and null ids, languages and sources pass through.

Usage: spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tremorgrid.execution import new_scratch_path
from tremorgrid.llm.corpus import prepare_for_arrow_udfs, held_out
from tremorgrid.llm.language_id import filter_by_language, fit_language_model
from tremorgrid.llm.line_templates import drop_template_lines
from tremorgrid.llm.mixing import resample
from tremorgrid.llm.packing import pack_documents
from tremorgrid.llm.queries import (
    END_OF_DOCUMENT_ID,
    quality_language_mixture,
    read,
    resolve_tokenizer_path,
)
from tremorgrid.llm.simhash import drop_near_duplicates
from tremorgrid.session import build_session
from tremorgrid.sources import files

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one of the corpus's languages.

    The model is trained on ``lang``, excluding held-out documents. Duplicate rows are kept or dropped together.
    """
    docs = prepare_for_arrow_udfs(docs.select(*COLUMNS))
    return filter_by_language(docs, fit_language_model(docs.where(~held_out())))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching recurring templates, drop documents left null or blank, and recompute ``n_chars``.

    For each template, the document with the smallest id keeps its lines, so heavily duplicated text is not lost
    entirely. Duplicate rows count as one document and are treated identically.
    """
    cleaned = drop_template_lines(
        prepare_for_arrow_udfs(docs.select(*COLUMNS)), keep_first=True
    )
    return cleaned.where(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Texts without words form a single cluster."""
    return drop_near_duplicates(
        prepare_for_arrow_udfs(docs.select(*COLUMNS)), shingle_words=3, radius=3
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target weights of the domains learned from ``labels``. Upsampled rows keep their id.

    A null or empty text has no tokens, and is sampled like any other. Duplicate rows are counted separately and
    sampled identically.
    """
    docs = prepare_for_arrow_udfs(docs.select(*COLUMNS))
    return resample(docs, quality_language_mixture(docs, read(spark, sf_dir, "labels")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of power-of-two length.

    A null text yields only the end-of-document token.
    """
    return pack_documents(
        prepare_for_arrow_udfs(docs), resolve_tokenizer_path(), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_dedup", remove_near_duplicates),
    ("domain_mixing", mix_domains),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's result is written as a Parquet table under ``output_dir`` (by default a new directory in the shared
    checkpoint directory) and read back. Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        success_markers = files.glob_paths(spark, output_dir, f"{name}/*/_SUCCESS")
        if success_markers:
            path = min(success_markers).removesuffix("/_SUCCESS")
        else:
            # Write to a new attempt directory and leave incomplete ones in place, so nothing is overwritten.
            path = f"{output_dir}/{name}/attempt-{len(files.glob_paths(spark, output_dir, f'{name}/*'))}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where each stage's table goes")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
