"""Runnable corpus jobs: each reads the tables in a folder and runs one operator on all rows.

Every function takes ``(spark, folder)``; the folder holds Parquet tables named
``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chronofold.llm import decontamination, language_model, line_cleaning, line_templates, main_text, mixing, simhash, token_files, toxicity, warc
from chronofold.sources.tables import fresh_folder, scan_table

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_table(spark, f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it is kept once its bad lines are gone."""
    return line_cleaning.document_quality(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the captures that the archives hold."""
    return warc.captured_pages(table(spark, folder, "pages"), fresh_folder(spark, "archives"))


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mixed_sizes(table(spark, folder, "documents"), block_words=256)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    return toxicity.document_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.document_components(table(spark, folder, "documents"))


def token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids and describe each document from the files."""
    written = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file(), fresh_folder(spark, "tokens"))
    return token_files.read_documents(written)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.page_texts(table(spark, folder, "pages"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item."""
    return decontamination.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that other documents share."""
    return line_templates.documents_without_recurring_lines(table(spark, folder, "documents"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a bigram model of four fifths of them."""
    return language_model.held_out_scores(table(spark, folder, "documents"))
