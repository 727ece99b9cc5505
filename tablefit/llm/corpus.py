"""Select and normalize the input columns shared by all corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), body)[0]


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and `extra_cols`, dropping rows with a null id."""
    doc_id = col("doc_id").cast("bigint")
    valid_docs = docs.filter(doc_id.isNotNull())
    return valid_docs.select(
        doc_id.alias("doc_id"), text_or_empty("text").alias("text"), *extra_cols
    )


def select_web_pages(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url`` and ``html`` (empty if null), dropping rows with a null id."""
    page_id = col("page_id").cast("bigint")
    return pages.filter(page_id.isNotNull()).select(
        page_id.alias("page_id"),
        col("url").cast("string").alias("url"),
        text_or_empty("html").alias("html"),
    )


def filter_documents_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Semi-join `docs` with `selected_ids` on ``doc_id``, then deduplicate by ``doc_id`` and ``text``."""
    return docs.join(selected_ids.select("doc_id"), "doc_id", "semi").dropDuplicates(
        ["doc_id", "text"]
    )
