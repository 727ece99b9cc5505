"""Queries that run each corpus operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tablefit.llm.exact_dedup import exact_duplicates
from tablefit.llm.html_extraction import extract_main_text
from tablefit.llm.jaccard_join import near_duplicates
from tablefit.llm.language_model import score_documents
from tablefit.llm.mixing import assign_schedules_round_robin, plan_mix
from tablefit.llm.packing import pack_documents
from tablefit.llm.pii import find_personal_data
from tablefit.llm.quality import evaluate_document_quality
from tablefit.llm.substring_dedup import remove_repeats
from tablefit.llm.warc import Archive
from tablefit.sources.tables import read_table
from tablefit.sources.workspace import scratch_path

# Source weights at the start, middle and end of training. They average 5, 2 and 1: high-weight
# sources decay while low-weight sources ramp up.
CURRICULUM = ((6.0, 5.5, 3.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the tokenizer file in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(directory, TOKENIZER_FILE)


def in_training_folds() -> Column:
    """Return a predicate selecting the six of seven folds used to train the language model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 7 != 2


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return its page index."""
    pages = read_table(spark, data_dir, "pages")
    return Archive.of_pages(pages, scratch_path(spark, "web-archive")).page_index()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_schedules_round_robin(docs, CURRICULUM))
    first_position = array_min("draws.position").alias("position")
    mix = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )
    return mix.orderBy(asc_nulls_last("position"), "doc_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_path(), END_ID).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda s: s["kind"] == kind)).cast("bigint")

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return removed word counts and a digest of the rest."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"), window=13)
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_training_folds()
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.9 on 3-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), words=3, percent=90
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts, and whether it passes the filters."""
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        col("removed_words").alias("n_removed_words"),
    )
