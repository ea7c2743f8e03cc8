"""Prepares the documents of a corpus for training, stage by stage.

Documents that fail the quality rules go first; of each group of near
duplicates one stays; documents holding benchmark passages are left out;
personal data is replaced by its kind; and what remains is encoded to tokens.
Every stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, contamination, near_duplicates, pii, quality_rules
from tripflow.llm.queries import vocabulary_definition
from tripflow.llm.text import free_name
from tripflow.sources.store import materialize
from tripflow.sources.tables import read_table


def keep_good(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    reason = free_name(documents, "failed_rule")
    return quality_rules.judge(documents, reason_column=reason).filter(F.col(reason).isNull()).select(*documents.columns)


def keep_distinct(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(documents)


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    # Held together in one column, the documents' own columns keep their values whatever their names.
    whole = documents.select(F.struct("*").alias("document"))
    found = contamination.find_contamination(whole, read_table(spark, root, "benchmark"), text_column="document.text")
    return found.filter("n_hit = 0").select("document.*")


def hide_personal_data(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact(documents, pii.fit_model(documents))


def to_tokens(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents with their packed token ids, their number, and whether decoding them gives the text back."""
    definition = vocabulary_definition()
    encoded = bpe.encode(documents, definition, decoded_column="decoded")
    return encoded.withColumns(
        {
            "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
            "decodes_to_text": F.col("decoded") == F.coalesce("text", F.lit("")),
        }
    ).drop("decoded")


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``root``."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, root), name)
    return documents
