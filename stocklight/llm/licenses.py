"""License detection by hashing canonicalized text, in pure Spark SQL.

Documents and known license texts are normalized to the same canonical form and joined on its SHA-256 digest. Matching
is exact: an entire document, paragraph or line must equal a known text. A sentence that only mentions a license, or a
license with an added clause, is therefore not reported.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    stack,
    struct,
    substr,
    when,
)

from stocklight.llm.license_texts import (
    NOTICE_PREFIXES,
    iter_license_names,
    iter_license_texts,
)
from stocklight.llm.skew import broadcast_if_small
from stocklight.storage import materialize

# Maps variant word prefixes to their canonical spelling, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sublicence": "sublicense",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Require a copyright symbol, year or placeholder so that a wrapped line starting with "copyright notice" is not matched.
_COPYRIGHT_LINE = (
    r"\n[^\p{L}\p{N}\n©(]*+(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+(?:\d{4}|copyright))[^\n]*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+(?![^\n]))?"
)
_BLANK_LINE = r"\n[ \t\r]*+(?=\n)"


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog as a DataFrame with ``license`` and ``text`` columns."""

    def to_dataframe(rows: Iterable[tuple[str, str]]) -> DataFrame:
        columns = (split(lit("\0".join(values)), "\0") for values in zip(*rows))
        return (
            spark.range(1).select(inline(arrays_zip(*columns))).toDF("license", "text")
        )

    notices = to_dataframe(iter_license_names()).withColumn(
        "opening", explode(lit(list(NOTICE_PREFIXES)))
    )
    return to_dataframe(iter_license_texts()).union(
        notices.select("license", concat_ws(" ", "opening", "text"))
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from a directory with one ``<identifier>.txt`` per license, such as the SPDX license list."""
    files = spark.read.text(directory, wholetext=True)
    return files.select(
        regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("license", "text")


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match documents against ``catalog`` and return one row per ``doc_id`` and distinct canonical text.

    - ``digest``: hex digest of the full canonical text. Null and empty texts hash as the empty string.
    - ``license``: the license matching the entire text, or null. If several match, the first by name is used.
    - ``licenses``: all licenses found, sorted; empty if there are none.
    - ``matches``: each match's ``scope`` (document, paragraph or line), 1-based ``number`` and ``license``.
      A single-line paragraph is reported as a line.

    Texts are never truncated or shuffled. Duplicate rows produce one row, a null id is treated as a regular id,
    extra columns are ignored, and empty input returns an empty result.
    """
    catalog = (
        load_builtin_licenses(documents.sparkSession) if catalog is None else catalog
    )
    entries = catalog.select(
        "license", _strip_line_breaks(canonicalize_lines(col("text"))).alias("letters")
    )
    lookup = entries.filter("letters != '' AND license IS NOT NULL").groupBy(
        sha2("letters", 256).alias("part_digest")
    )
    lookup = broadcast_if_small(
        materialize(lookup.agg(F.min("license").alias("license")))
    )

    canonical = documents.select(
        "doc_id", canonicalize_lines(col("text")).alias("lines")
    )
    digest = sha2(_strip_line_breaks(col("lines")), 256)
    parts_by_scope = canonical.select("doc_id", digest.alias("digest"), "lines").select(
        "doc_id",
        "digest",
        stack(
            lit(3),
            *(lit("document"), array(lit(""))),
            *(lit("paragraph"), split(btrim("lines", lit("\n\f")), "\n\f[\n\f]*")),
            *(lit("line"), split("lines", "\n")),
        ).alias("scope", "parts"),
    )
    is_document = col("scope") == "document"
    parts = (
        parts_by_scope.select(
            "doc_id", "digest", "scope", posexplode("parts").alias("index", "part")
        )
        .filter((col("scope") != "paragraph") | col("part").contains("\n"))
        .withColumn(
            "part_digest",
            when(is_document, col("digest")).otherwise(
                sha2(_strip_line_breaks(col("part")), 256)
            ),
        )
    )
    is_matched = col("license").isNotNull()
    match = struct("scope", (col("index") + 1).alias("number"), "license")
    return (
        parts.drop("part")
        .join(lookup, "part_digest", "left")
        .filter(is_document | is_matched)
        .groupBy("doc_id", "digest")
        .agg(array_sort(collect_set(when(is_matched, match))).alias("matches"))
        .select(
            "doc_id",
            "digest",
            get(F.filter("matches", lambda m: m["scope"] == "document"), 0)[
                "license"
            ].alias("license"),
            array_sort(array_distinct("matches.license")).alias("licenses"),
            "matches",
        )
    )


def canonicalize_lines(text: Column) -> Column:
    """Lowercase the text, remove copyright lines, normalize spelling and keep only letters and digits.

    Line breaks are kept and blank lines are marked with a form feed to preserve line and paragraph boundaries.
    """
    lowercased = concat(lit("\n"), lower(coalesce(text, lit(""))))
    cleaned = regexp_replace(
        regexp_replace(lowercased, _BLANK_LINE, "\n\f"), _COPYRIGHT_LINE, "\n"
    )
    expanded = replace(replace(cleaned, lit("&"), lit(" and ")), lit("\n"), lit("\n "))
    words = regexp_replace(expanded, r"[^a-z \p{L}\p{N}\n\f]++", " ")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        words = replace(words, lit(f" {variant}"), lit(f" {canonical}"))
    return substr(replace(words, lit(" ")), lit(2))


def _strip_line_breaks(lines: Column) -> Column:
    return replace(replace(lines, lit("\n")), lit("\f"))
