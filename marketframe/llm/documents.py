"""Document schema and key conventions shared by all text operators.

A document has an integer ``doc_id`` and a ``text``. Null text is treated as empty. Ids may be
duplicated or null: rows with the same id and text are one document and get the same result, and other
rows are distinguished by a hash of their text. *Corpus order* sorts by id, nulls last, then by that hash.
Additional columns are never read, regardless of their names.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-null composite key that identifies a document. Sorting by it gives corpus order.
DOC_KEY_COLUMNS = ["key_id", "key_hash"]
MAX_DOC_ID = 2**63 - 1

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS``, ``doc_id``, a non-null ``text``, and the original columns in a ``row`` struct."""
    doc_id = F.col("doc_id").cast("long")
    text = non_null_text("text")
    return docs.select(
        F.coalesce(doc_id, F.lit(MAX_DOC_ID)).alias("key_id"),
        F.xxhash64(doc_id.isNull(), text).alias("key_hash"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.struct("*").alias("row"),
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the output of ``with_doc_key`` to a narrow ``annotations`` table on the document key.

    Annotations grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the
    documents, and the text is shuffled only once, inside ``row``.
    """
    joined = docs.drop("text").join(
        annotations.hint("shuffle_hash"), DOC_KEY_COLUMNS, how
    )
    return (
        joined.withColumn("text", non_null_text("row.text"))
        if "text" in docs.columns
        else joined
    )


def restore_input_columns(df: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the input columns saved by ``with_doc_key``. ``overrides`` replace matching columns or are appended."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row").getField(name).alias(name) for name in names}
    columns.update({name: column.alias(name) for name, column in overrides.items()})
    return df.select(*columns.values())


def non_null_text(name: str) -> Column:
    """Cast the column ``name`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
