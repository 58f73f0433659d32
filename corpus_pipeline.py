"""From raw documents to token files: drop toxic texts, near copies and benchmark leaks, mix, encode.

``STAGES`` lists the stages in order. Each takes (spark, documents, folder with the other
tables) and works on everything that the stage before it kept. ``run`` writes each result as
Parquet before the next stage reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofold.llm import decontamination, jobs, mixing, simhash, token_files, toxicity
from chronofold.sources.tables import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    return toxicity.drop_toxic(docs, jobs.table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_benchmark_text(docs, jobs.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed by weight, in the order of the mix; documents of scarce sources appear up to three times."""
    return mixing.mixed_texts(docs, block_words=256)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, in its order, described document by document."""
    written = token_files.write_token_files(docs, jobs.tokenizer_file(), fresh_folder(spark, "tokens"), as_stored=True)
    return token_files.read_documents(written)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; returns the last one's result."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
