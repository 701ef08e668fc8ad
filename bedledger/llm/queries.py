"""Queries that run the operators on a folder of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedledger.llm.language import fit_language_model, identify_languages
from bedledger.llm.mixing import assign_cyclic_weights, plan_mix
from bedledger.llm.packing import plan_packing, compute_training_costs
from bedledger.llm.search import bm25_top_k
from bedledger.llm.secret_scan import BASE_PATTERNS, scan_secrets
from bedledger.llm.sharding import assign_shards
from bedledger.llm.simhash import find_near_duplicate_groups
from bedledger.llm.suffix_dedup import remove_repeated_passages
from bedledger.llm.tokens import Tokenizer, token_count
from bedledger.sources.tables import FolderSource

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 24
# Storage overhead per document, excluding its text.
RECORD_BYTES = 8
# Documents whose ID is a multiple of this value are used as search queries.
QUERY_STRIDE = 50


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, with columns doc_id, text, lang, source and n_chars."""
    return FolderSource(folder).load(spark, "documents")


def plan_token_placements(docs: DataFrame) -> DataFrame:
    """Plan how each document's tokens are packed into sequences of the ``SEQUENCE_LENGTHS``."""
    num_tokens = token_count("text", Tokenizer.load())
    return plan_packing(docs, num_tokens, compute_training_costs(SEQUENCE_LENGTHS))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of five allowed lengths."""
    return plan_token_placements(read_documents(spark, folder))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_documents(spark, folder).withColumn("held_out", fold.eqNullSafe(1))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size")
    entries = read_documents(spark, folder).select(
        "doc_id", size, F.crc32(text).alias("text_crc32"), "lang", "source"
    )
    sharded = assign_shards(
        entries, "size", ["lang", "source", F.log("size")], shards=NUM_SHARDS
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 hits, using the full text of every 50th document as a query."""
    docs = read_documents(spark, folder)
    query_docs = docs.filter(F.col("doc_id") % QUERY_STRIDE == 0)
    return bm25_top_k(
        docs, query_docs.select(F.col("doc_id").alias("query_id"), "text")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the secrets in each document."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda x: x.kind.isin(*kinds))

    base_kinds = [kind for kind, _, _ in BASE_PATTERNS]
    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing later occurrences of passages of 100+ bytes."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document in a source mix with cyclic weights 1, 2, 3."""
    docs = read_documents(spark, folder)
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )
