"""Licence detection using digests of normalised text.

Normalisation removes case, whitespace, punctuation, list numbering, copyright lines and the holder's name, and
standardises equivalent spellings. The SHA-256 of the result is then joined to the digests of the known licences, so a
match means that the wording is otherwise identical. Each document's full text is matched to detect licence files, and
its paragraphs and lines are matched to detect notices and licence headers embedded in other documents. Only DataFrame
functions are used, and only digests are shuffled.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    transform,
    url_decode,
    when,
    xxhash64,
)

from shelflife.llm.identity import document_key
from shelflife.llm.known_licences import known_licences
from shelflife.session import materialize
from shelflife.sources.files import glob_escape

#: Maps variant word stems to their canonical spelling. Applied after whitespace is removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX_PATTERN = r"^[^\p{L}\p{N}\v]*"
# Require a year, symbol or placeholder to avoid matching a wrapped sentence that starts with "copyright".
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4}).*+"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z]|[ivx]{1,4})"
# Remove parenthesised list numbers at any position, since rewrapping a text can move them to the start of a line.
_IGNORED_TEXT_PATTERN = rf"(?m){_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN}[.)](?=[ \t]))|\({_LIST_NUMBER_PATTERN}\)"
_RIGHTS_RESERVED = "allrightsreserved"
_LIABILITY_MARKER = "innoeventshall"
#: The (prefix, suffix) pairs that surround the copyright holder's name in licences with a liability clause.
_HOLDER_NAME_DELIMITERS = (
    ("neitherthenameof", "contributorsmaybeusedtoendorse"),
    ("softwareisprovidedby", "asisandanyexpress"),
    ("asisand", "disclaimsallwarranties"),
    (_LIABILITY_MARKER, "beliableforany"),
)
_MAX_HOLDER_NAME_LENGTH = 80


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one text file per licence, named after the file without any ``.txt``."""
    files_df = spark.read.text(glob_escape(str(folder)), wholetext=True)
    # Spark returns a URI-encoded file name. Escape "+" so that it is not decoded as a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return files_df.select(
        regexp_replace(file_name, r"\.txt$", "").alias("licence"),
        col("value").alias("text"),
    )


def compute_licence_digests(licences: DataFrame) -> DataFrame:
    """Return distinct ``digest`` and ``licence`` pairs from ``licence`` and ``text`` rows, dropping blank entries.

    A row without text may provide a precomputed ``canonical_digest`` instead.
    """
    precomputed_digest = (
        col("canonical_digest") if "canonical_digest" in licences.columns else lit(None)
    )
    normalized_df = licences.select(
        "licence",
        _remove_line_breaks(_normalize_lines(col("text"))).alias("wording"),
        precomputed_digest.cast("string").alias("given"),
    )
    digest = when(col("wording") != "", _compute_digest(col("wording"))).otherwise(
        col("given")
    )
    return normalized_df.select(digest.alias("digest"), "licence").dropna().distinct()


def scan_licences(
    docs: DataFrame,
    licences: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, the ``digest`` of its full text, and the detected licences.

    ``text_licence`` is the licence matching the full text, or the first in sort order if several match. ``licences`` is
    the sorted list of licences matching the full text, a single line or consecutive paragraphs. Paragraph breaks must
    agree with the catalogue text, so a licence known only by its digest cannot match a sequence of paragraphs.
    The ``licences`` argument defaults to :func:`known_licences`.

    A text that is null or empty after normalisation has no digest and matches nothing. A null id is treated like any
    other id. Rows are deduplicated by id and text.
    """
    # Materialise the catalogue so that Spark knows its size and uses a broadcast hash join only if it is small.
    catalogue_df = materialize(
        _hash_licence_parts(
            known_licences(docs.sparkSession) if licences is None else licences
        )
    )
    # Salt null join keys: blank texts can be common and would all land in one partition in a shuffle join.
    digest_matches = coalesce("digest", F.hash("document").cast("string")) == col(
        "known"
    )
    is_eligible_part = col("is_paragraph") | (col("places") == 1)
    joined_df = _hash_document_parts(docs, doc_id, text).join(
        catalogue_df, digest_matches & is_eligible_part, "left"
    )
    # A licence's paragraphs are consecutive if and only if they share the same start offset (part - place).
    sequences_df = (
        joined_df.where((col("part") == 0) | col("licence").isNotNull())
        .groupBy(
            "document",
            "licence",
            "edition",
            "places",
            (col("part") - col("place")).alias("first"),
        )
        .agg(
            F.max(when(col("part") == 0, col("digest"))).alias("digest"),
            collect_set("place").alias("seen"),
        )
    )
    results_df = sequences_df.groupBy("document").agg(
        F.max("digest").alias("digest"),
        F.min(when(col("digest").isNotNull(), col("licence"))).alias("text_licence"),
        array_sort(
            collect_set(when(size("seen") == col("places"), col("licence")))
        ).alias("licences"),
    )
    return results_df.select(
        col("document.id").alias(doc_id), "digest", "text_licence", "licences"
    )


def _hash_document_parts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Compute a ``digest`` per ``part``. Part 0 is the full text, followed by the paragraphs and remaining lines."""
    normalized_df = docs.select(
        document_key(doc_id, text).alias("document"),
        _normalize_lines(col(text)).alias("lines"),
    )
    paragraphs_df = normalized_df.withColumn(
        "paragraphs", _split_paragraphs(col("lines"))
    )
    # Skip a document's only paragraph, since it duplicates the full text.
    paragraph_count = when(size("paragraphs") > 1, size("paragraphs")).otherwise(0)
    lines = array_except(split("lines", "\n"), array_append("paragraphs", ""))
    parts = concat(
        array(_remove_line_breaks(col("lines"))),
        F.slice("paragraphs", 1, paragraph_count),
        lines,
    )
    parts_df = paragraphs_df.select(
        "document", paragraph_count.alias("count"), parts.alias("wordings")
    )
    return parts_df.select(
        "document", "count", posexplode_outer("wordings").alias("part", "wording")
    ).select(
        "document",
        "part",
        col("part").between(1, col("count")).alias("is_paragraph"),
        when(col("wording") != "", _compute_digest(col("wording"))).alias("digest"),
    )


def _hash_licence_parts(licences: DataFrame) -> DataFrame:
    """Hash each licence in full and by paragraph, giving a ``known`` digest per ``edition`` and position (``place``)."""
    full_text_df = compute_licence_digests(licences).select(
        "licence", array("digest").alias("digests")
    )
    paragraphs_df = licences.select(
        "licence",
        transform(
            _split_paragraphs(_normalize_lines(col("text"))), _compute_digest
        ).alias("digests"),
    )
    editions_df = full_text_df.union(paragraphs_df).dropna().distinct()
    return editions_df.select(
        "licence",
        xxhash64("digests").alias("edition"),
        size("digests").alias("places"),
        posexplode("digests").alias("place", "known"),
    )


def _split_paragraphs(lines: Column) -> Column:
    return array_remove(transform(split(lines, "\n\n"), _remove_line_breaks), "")


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list numbers, and keep only letters, digits and line breaks."""
    lowercase_text = replace(lower(coalesce(text, lit(""))), lit("&"), lit("and"))
    cleaned_text = regexp_replace(lowercase_text, _IGNORED_TEXT_PATTERN, "")
    return regexp_replace(cleaned_text, r"[^\p{L}\p{N}\n]++", "")


def _remove_line_breaks(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _compute_digest(wording: Column) -> Column:
    """Hash the canonical text. "All rights reserved" is dropped as part of the copyright line unless it stands alone."""
    canonical = when(wording == _RIGHTS_RESERVED, wording).otherwise(
        replace(wording, lit(_RIGHTS_RESERVED))
    )
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(spelling))
    for prefix, suffix in _HOLDER_NAME_DELIMITERS:
        canonical = regexp_replace(
            canonical,
            f"{prefix}.{{1,{_MAX_HOLDER_NAME_LENGTH}}}?{suffix}",
            prefix + suffix,
        )
    # Check for substrings first: searching is much faster than replacing in Spark, and most texts need no replacement.
    search_terms = [
        _RIGHTS_RESERVED,
        *EQUIVALENT_SPELLINGS,
        *(prefix for prefix, _ in _HOLDER_NAME_DELIMITERS),
    ]
    has_variant = reduce(operator.or_, map(wording.contains, search_terms))
    return sha2(when(has_variant, canonical).otherwise(wording), 256)
