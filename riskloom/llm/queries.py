"""Queries that run each corpus operator over a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.html_extraction import extract_main_text
from riskloom.llm.mixing import MixResult, mix_sources
from riskloom.llm.packing import pack_documents, write_packed
from riskloom.llm.sharding import assign_shards
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.substring_dedup import remove_repeated_words
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.tokenizer import Vocabulary
from riskloom.llm.top_k_search import quantize, top_k_inner_products
from riskloom.llm.toxicity import ToxicityModel, score_toxicity
from riskloom.llm.toxicity_training import fit_toxicity
from riskloom.sources.scratch import materialize, resolve_output_folder

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
N_SHARDS, RECORD_OVERHEAD_BYTES = 40, 16


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the toxicity grammar on 80% of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def build_training_mix(docs: DataFrame) -> MixResult:
    """Build the mix, assigning ``SOURCE_WEIGHTS`` round-robin to sorted sources (nulls last)."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[source_idx % len(SOURCE_WEIGHTS)]
    weights = docs.select("source").distinct().withColumn("weight", weight)
    return mix_sources(docs, weights, BUDGET_RATIO, MAX_EPOCHS)


def record_bytes() -> Column:
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors of every 100th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_k_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 35-word sequences and summarize each document."""
    deduped = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc, place, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS phrase, word
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc, place, word, size = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated
    FROM windows
), kept AS (
    SELECT doc, place, word FROM judged
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING)
), texts AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN texts USING (doc)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, stripping navigation, ads, comments and markup."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_training_mix(docs).usage.select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Write all documents as sequences of 2,048 token ids and return the output table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sequences = pack_documents(docs, Vocabulary.load(rank_file), length=2048)
    return write_packed(
        sequences, resolve_output_folder(spark, output_dir, "packed-sequences")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 400-byte substrings and summarize each document."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), length=400
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes; ``slot`` is the position within a shard."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    map_folder = resolve_output_folder(spark, output_dir, "slot-map")
    return assign_shards(
        materialize(records), F.col("size"), N_SHARDS, map_folder
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
