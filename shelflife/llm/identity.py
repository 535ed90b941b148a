"""Keys for joining results back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, xxhash64


def document_key(doc_id: str, text: str) -> Column:
    """Build a non-null grouping and join key. The text hash distinguishes documents with null or duplicate ids."""
    return struct(col(doc_id).alias("id"), xxhash64(text).alias("text_hash"))
