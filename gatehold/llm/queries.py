"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehold.llm.documents import text_bytes
from gatehold.llm.jaccard import near_duplicate_groups
from gatehold.llm.language import (
    identify_languages,
    train_language_model,
    with_page_content,
)
from gatehold.llm.mixing import plan_mix
from gatehold.llm.packing import pack_documents
from gatehold.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from gatehold.llm.quality_rules import SIGNALS, apply_quality_rules
from gatehold.llm.repeats import remove_repeats
from gatehold.llm.search import quantise, top_inner_products
from gatehold.llm.tables import read_table
from gatehold.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
QUALITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
VECTOR_SCALE = 256
QUERY_ID_STRIDE = 50
NEIGHBOURS = 5


def _is_held_out() -> Column:
    """Return whether a document is in the held-out evaluation split (one third of the documents)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _n_bytes() -> Column:
    return F.length(text_bytes()).cast("long").alias("n_bytes")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs`` with the labels in ``data_dir``, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counted.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document. Documents have no markup and use their source as the host.

    The documents' own language labels are used only to train the text model.
    """
    docs = read_table(spark, data_dir, "documents")
    plain_docs = docs.selectExpr("doc_id", "text", "source AS host")
    docs_and_pages = plain_docs.unionByName(
        with_page_content(read_table(spark, data_dir, "pages")),
        allowMissingColumns=True,
    )
    return identify_languages(
        docs_and_pages, train_language_model(docs), ["doc_id", "page_id"]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether its true label was held out."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"), PACKING_TOKENIZER)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five quantised embeddings by inner product for every fiftieth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400 bytes or more and return each document's removal counts, content hash and cleaned text."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _n_bytes(),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "clean_text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's smallest id."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules after per-source boilerplate removal."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return results.select(
        "doc_id", *SIGNALS, "base_failed", "kept", n_removed_lines, "n_removed_words"
    )
