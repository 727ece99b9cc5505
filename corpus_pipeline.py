"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including
extra ones, and empty input produces an empty result. Rows with a null ID are dropped.

Null text is treated as empty: quality filtering rejects it, exact deduplication keeps one such row,
near deduplication keeps all of them, mixing never samples it, and packing emits only the end token.
Duplicate rows pass quality filtering together, are reduced to one row by either deduplication
stage, and are counted separately in mixing and packing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablefit.llm.exact_dedup import drop_exact_duplicates
from tablefit.llm.jaccard_join import drop_near_duplicates
from tablefit.llm.mixing import assign_schedules_round_robin, mix_documents
from tablefit.llm.packing import assemble_sequences, pack_documents
from tablefit.llm.quality import clean_documents
from tablefit.llm.queries import CURRICULUM, END_ID, tokenizer_path
from tablefit.llm.scratch import materialize, write_table
from tablefit.sources.tables import read_table
from tablefit.sources.workspace import temporary_scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    return clean_documents(docs).withColumn("n_chars", length("text").cast("bigint"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, words=5, percent=80)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion, in curriculum order."""
    return mix_documents(docs, assign_schedules_round_robin(docs, CURRICULUM))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, including duplicates, into 2,048-token sequences; return segments with IDs."""
    return pack_documents(docs, tokenizer_path(), END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with temporary_scratch(spark):
        write_table(assemble_sequences(run(spark, args.data_dir)), args.output)


if __name__ == "__main__":
    main()
