"""From raw documents to a training mix: the stages of the corpus pipeline, in order.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps, with their
columns. Its result is written before the next stage reads it, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, language, mixing, ngram_join, secrets
from ledgerlake.llm.components import written
from ledgerlake.sources.tables import parquet_scan, table_path


def identify(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents without letters, null texts included, and identifies the others' languages.

    Missing languages are filled in, and given ones corrected where the text clearly is in another.
    With no labelled document to learn from, they stay as they are.
    """
    return language.keep_identified(docs, language.train_language_model(docs, language.vocabulary_path()))


def deduplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id.

    Documents without words are like no other and all stay.
    """
    return ngram_join.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents of which at least one word in 20 repeats benchmark items; null texts stay."""
    return decontamination.drop_contaminated(docs, parquet_scan(spark, table_path(source_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces secrets in the texts and corrects their recorded lengths, where the table has them.

    Null texts and null lengths stay null.
    """
    clean = secrets.redact_secrets(docs, secrets.fit_secret_network(secrets.labelled_findings(docs)))
    if "n_chars" not in docs.columns:
        return clean
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), length))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draws the documents of the training mix, epoch by epoch; an empty table gives an empty mix."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", identify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table."""
    docs = parquet_scan(spark, table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
