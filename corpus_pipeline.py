"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept. All but the last return documents again, and each
result is written to the shared folder and read back, so a lost executor never repeats an earlier stage.
Further columns pass through unchanged until packing. Texts count whole at any length, and a null text as empty.

Run it as `python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cartwarden.llm import jaccard, mixing, packing, quality, queries, repeats
from cartwarden.session import build_session
from cartwarden.workspace import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Without labels, keep all."""
    return quality.filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group.

    Documents with no words are not treated as duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100 or more bytes that duplicate earlier text, and recompute `n_chars`.

    Documents consisting entirely of such passages are dropped.
    """
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Upsampled copies keep the original document id."""
    return mixing.mix(docs, queries.STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including copies, and pack them into 1024-token sequences. Null text is treated as empty."""
    return packing.pack_documents(docs, queries.get_standard_tokenizer_path())


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_repeated_passages", remove_repeated_passages),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences.

    Empty input produces an empty result. Only the final table is retained.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *document_stages, (final_stage_name, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in document_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)
