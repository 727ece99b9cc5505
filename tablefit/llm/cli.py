"""Run a corpus operator as a standalone job: ``python -m tablefit.llm <job> <source> <output>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablefit.llm.exact_dedup import drop_exact_duplicates
from tablefit.llm.html_extraction import extract_main_text
from tablefit.llm.jaccard_join import drop_near_duplicates
from tablefit.llm.language_model import score_documents
from tablefit.llm.mixing import assign_schedules_round_robin, mix_documents
from tablefit.llm.packing import assemble_sequences, pack_documents
from tablefit.llm.pii import find_personal_data
from tablefit.llm.quality import clean_documents
from tablefit.llm.queries import CURRICULUM, END_ID, in_training_folds, tokenizer_path
from tablefit.llm.substring_dedup import remove_repeats
from tablefit.llm.warc import Archive, read_warc_files, write_warc_files


def score(docs: DataFrame) -> DataFrame:
    return score_documents(docs, in_training_folds())


def mix(docs: DataFrame) -> DataFrame:
    return mix_documents(docs, assign_schedules_round_robin(docs, CURRICULUM))


def pack(docs: DataFrame) -> DataFrame:
    return assemble_sequences(pack_documents(docs, tokenizer_path(), END_ID))


def archive_pages(spark: SparkSession, source: str, output: str) -> None:
    Archive.of_pages(spark.read.parquet(source), output)


def import_warc(spark: SparkSession, source: str, output: str) -> None:
    Archive.of_records(read_warc_files(spark, source), output)


def export_warc(spark: SparkSession, source: str, output: str) -> None:
    write_warc_files(Archive(spark, source).records(), output)


TABLE_JOBS = {
    "extract": extract_main_text,
    "clean": clean_documents,
    "dedup-exact": drop_exact_duplicates,
    "dedup-near": drop_near_duplicates,
    "dedup-passages": remove_repeats,
    "find-personal-data": find_personal_data,
    "score": score,
    "mix": mix,
    "pack": pack,
}
ARCHIVE_JOBS = {
    "archive": archive_pages,
    "import-warc": import_warc,
    "export-warc": export_warc,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tablefit.llm", description="Prepare a training corpus."
    )
    parser.add_argument("job", choices=[*ARCHIVE_JOBS, *TABLE_JOBS])
    parser.add_argument(
        "source", help="a Parquet table of pages or documents, WARC files or an archive"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablefit {args.job}").getOrCreate()
    if args.job in ARCHIVE_JOBS:
        ARCHIVE_JOBS[args.job](spark, args.source, args.output)
    else:
        TABLE_JOBS[args.job](spark.read.parquet(args.source)).write.parquet(args.output)
