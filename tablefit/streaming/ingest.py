"""Streaming ingestion of incoming files into Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablefit.jobs.loading import build_load_results, sort_lines
from tablefit.operators.orders import with_date_features, with_finite_amounts
from tablefit.retail import DATE_FEATURES, MAIN_MEASURES, ROW_KEY, ROW_VERSION
from tablefit.sources.tables import from_records
from tablefit.streaming.keyed_table import KeyedTable
from tablefit.streaming.runner import start


def start_csv_ingest(
    df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid records from incoming cleaned CSV files to a typed table; quarantine the rest.

    Both outputs are partitions of one file sink, whose metadata log commits each batch atomically.
    """
    writer = sort_lines(df).writeStream.format("parquet").partitionBy("kind")
    return start(
        df.sparkSession, writer.option("path", f"{output}/lines"), output, interval
    )


def read_ingested(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the committed ``records``, ``quarantine`` and ``files`` (file totals) tables."""
    schema = sort_lines(
        from_records(spark, [], "file_name string, line_text string")
    ).schema
    return build_load_results(spark.read.schema(schema).parquet(f"{output}/lines"))


def order_lines_table(output: str) -> KeyedTable:
    return KeyedTable(f"{output}/order_lines", [ROW_KEY], ROW_VERSION)


def start_order_upsert(
    export_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming order lines with their date features into `order_lines_table`.

    The table resolves the latest version of each key, so the stream needs no state or watermark.
    """
    prepared_df = with_date_features(with_finite_amounts(export_df))
    order_lines_df = prepared_df.select(
        ROW_KEY, ROW_VERSION, *MAIN_MEASURES, *DATE_FEATURES
    )
    table = order_lines_table(output)
    writer = order_lines_df.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return start(export_df.sparkSession, writer, output, interval)
