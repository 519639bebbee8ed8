"""Predefined corpus queries. Each takes a SparkSession and a data directory and applies one operator to a table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    nullif,
    octet_length,
    sha2,
    size,
    to_json,
)

from cartwarden.llm import (
    chat,
    extraction,
    fingerprints,
    jaccard,
    licences,
    mixing,
    packing,
    quality,
    repeats,
    search,
)

# Assign source weights 3, 1, 2 round-robin, with a budget of 1.5x the corpus size and upsampling capped at 2x.
STANDARD_MIX = mixing.MixtureConfig(
    mixing.cycling_weights([3, 1, 2]), volume=1.5, max_rate=2
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_standard_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the 50,000-token byte-level BPE file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.SubwordClassifier:
    """Train the quality classifier, excluding the held-out labels."""
    return quality.train_classifier(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(docs, data_dir).score("text")
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, ranked by inner product after quantization."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantise("embedding").alias("vector")
    )
    return search.top_k_by_inner_product(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and the path of the element that contains it."""
    extracted_df = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "path", "by_consensus"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint using a lexicon built from the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprints.compute_fingerprints(docs, fingerprints.build_lexicon(docs))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses joined by AND, their most restrictive category and the findings."""
    scanned_df = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        nullif(array_join("licences", " AND "), lit("")).alias("licences"),
        "category",
        size("findings").alias("n_findings"),
        to_json("findings").alias("findings"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    plan_df = mixing.plan_copies(read_table(spark, data_dir, "documents"), STANDARD_MIX)
    sampled_word_count = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "document.source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=True
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    sequences = packing.pack_documents(
        read_table(spark, data_dir, "documents"), get_standard_tokenizer_path()
    )
    chunk_tokens = col("token_ids").substr(
        (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(chunk_tokens).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        (length("token_ids") / 4).cast("bigint").alias("padded_length"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on spans that repeat 100 or more earlier bytes, with a hash of the remaining text."""
    split_df = repeats.split_on_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("document.text"), lit(0)).cast("bigint")
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return split_df.select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(array_join(col("kept").cast("array<string>"), ""), 256).alias(
            "kept_sha256"
        ),
    )
