"""Queries that run the corpus operators on full tables with production settings.

Every query takes a session and the folder containing the Parquet tables ``documents``, ``labels``
and ``pages``, and returns a DataFrame. The inputs are never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.llm.fuzzy_lines import drop_fuzzy_lines
from quietmerge.llm.licenses import scan_licenses
from quietmerge.llm.main_text import extract_main_text
from quietmerge.llm.mixing import Weights, mix_sources
from quietmerge.llm.near_duplicates import group_near_duplicates
from quietmerge.llm.passages import drop_repeated_passages
from quietmerge.llm.piece_encoding import encode_pieces
from quietmerge.llm.piece_model import PieceModel
from quietmerge.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    sample_trusted_documents,
)
from quietmerge.llm.quotas import Source
from quietmerge.llm.token_files import read_token_files, write_token_files
from quietmerge.llm.workers import resolve_tokenizer_path
from quietmerge.operators.skew import join_on_keys
from quietmerge.sources.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the id and text of every document."""
    return read_table(spark, folder, "documents").select("doc_id", "text")


def fit_quality_model_from_labels(docs: DataFrame, folder: str) -> QualityModel:
    """Fit a model on ``docs``, trusting those labelled high quality and not labelled toxic."""
    labels_df = read_table(docs.sparkSession, folder, "labels")
    approved_df = labels_df.where("quality = 1 AND toxic IS DISTINCT FROM 1")
    return fit_quality_model(sample_trusted_documents(docs, approved_df), docs)


def rotating_weights(sources: Sequence[Source]) -> Weights:
    """Assign the weights 1, 2 and 3 to ``sources`` in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, similarity to trusted text and ``kept`` flag."""
    docs = read_texts(spark, folder)
    return score_quality(docs, fit_quality_model_from_labels(docs, folder)).drop("text")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    output_folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_texts(spark, folder),
        output_folder,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    return (
        read_token_files(spark, output_folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    return drop_repeated_passages(read_texts(spark, folder), common_count=2)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document, with the matching sentences as evidence."""
    return scan_licenses(read_texts(spark, folder)).drop("text")


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document."""
    return drop_fuzzy_lines(read_texts(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard similarity >= 80%)."""
    return group_near_duplicates(read_texts(spark, folder)).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contribution to a corpus-sized mix, using ``rotating_weights``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mix = mix_sources(docs, rotating_weights)
    joined_df = join_on_keys(
        mix.rows, F.broadcast(mix.sources), ["source"], "left", null_safe=True
    )
    return joined_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages_df).drop("html")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    return encode_pieces(read_texts(spark, folder), model, verify=True).drop("text")
