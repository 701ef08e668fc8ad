"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages but the last return the ``documents`` columns, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.llm.language import fit_language_model, filter_by_language
from bedledger.llm.mixing import assign_cyclic_weights, mix_documents
from bedledger.llm.queries import SOURCE_WEIGHTS, read_documents, plan_token_placements
from bedledger.llm.secret_scan import redact_secrets
from bedledger.llm.simhash import drop_near_duplicates
from bedledger.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or don't confidently match a corpus language.

    The model is trained on rows with a ``lang`` label; unlabeled rows can still pass the filter.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash cluster, choosing the smallest ID (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so that each source's share of words matches its weight.

    A null source is treated as its own source, and texts with no words are dropped.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences."""
    return plan_token_placements(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
