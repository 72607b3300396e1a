"""Licence detection by normalized digest: texts that differ only in formatting have the same SHA-256.

Each document is matched in full to detect licence files, and line by line to detect one-line notices
in other texts. A licence that is merely mentioned in a sentence is not reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
)

from keelbook.llm.frames import KEY_COLUMNS, with_document_keys, text_column
from keelbook.operators.relational import lookup
from keelbook.sources.scratch import materialize

# Maps each spelling variant to its standard form, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "organisation": "organization",
    "programme": "program",
    "whilst": "while",
    "https": "http",
}

# Words after "copyright" that indicate ordinary prose rather than a holder's name.
COPYRIGHT_PROSE_PATTERN = (
    "and|disclaimer|doctrines|holders?|in|interest|is|laws?|licen[cs]e|line|notices?|of|on|or|owners?|permission"
    "|statement|treaty|the (?:library|software)"
)
# Words that start the licence terms and therefore end a holder's name.
TERMS_START_PATTERN = "all rights|distributed|everyone|licen[cs]ed?|permission|redistributions?|released|spdx|this|use|you"
# Abbreviations in holder names, where the trailing period does not end a sentence.
ABBREVIATION_PATTERN = "al|co|corp|dr|inc|jr|llc|ltd|pty|sr|st"

# A copyright statement is a mark plus a short holder name, up to the end of the sentence or line, or the terms.
LINE_START_PATTERN = r"^[^\p{L}\p{N}\n]*?"
COPYRIGHT_MARK_PATTERN = (
    r"copyright[^\p{L}\p{N}\n]*(?:\(c\)|©|\d{4}|year|yyyy)|©|\(c\) *\d{4}"
    rf"|{LINE_START_PATTERN}copyright ++(?=\S)(?!(?:{COPYRIGHT_PROSE_PATTERN})\b)"
)
COPYRIGHT_HOLDER_PATTERN = rf"[^\n]{{0,200}}?(?:(?= (?:{TERMS_START_PATTERN})\b)|(?<=\p{{L}}{{2}})(?<!\b(?:{ABBREVIATION_PATTERN}))\.(?= )|$)"
COPYRIGHT_STATEMENT_PATTERN = rf"(?md)(?:{COPYRIGHT_MARK_PATTERN})(?:{COPYRIGHT_HOLDER_PATTERN})?( +all rights reserved)?"
LIST_MARKER_PATTERN = rf"(?md){LINE_START_PATTERN}(\d{{1,2}}|[a-z])[.)](?= )"

# Matches "all rights reserved" between the title and the terms of a normalized text.
LEADING_RIGHTS_RESERVED_PATTERN = (
    r"\A((?: [^ ]+){0,8}?)(?: all rights reserved)+(?= [^ ])"
)

MAX_BROADCAST_DIGESTS = 200_000


def scan_licenses(docs: DataFrame, known_digests: DataFrame) -> DataFrame:
    """Match documents against a lookup table of `license` and `digest`, e.g. from `compute_license_digests`.

    Returns each row's `doc_id` and sorted `licenses`: the full-text matches if `is_license_text` is true,
    otherwise the line matches. The full-text `digest` can be used to group unknown licence files. Null or
    empty texts have no licence. If a digest maps to several licence names, all are reported.
    """
    known_digests = materialize(
        known_digests.select("license", "digest").dropna().distinct()
    )
    known_digests = (
        broadcast(known_digests)
        if known_digests.count() <= MAX_BROADCAST_DIGESTS
        else known_digests
    )

    texts = with_document_keys(docs.select("doc_id", "text"))
    normalized = texts.select(
        *KEY_COLUMNS, explode(array(normalize_lines(col("text")))).alias("lines")
    )
    candidate_texts = array_prepend(split("lines", "\n"), _join_lines(col("lines")))
    exploded = normalized.select(
        *KEY_COLUMNS, posexplode(candidate_texts).alias("place", "unit")
    )
    matched = lookup(
        exploded.select(*KEY_COLUMNS, expr("place = 0 AS is_whole"), _digest("unit")),
        known_digests,
        ["digest"],
    )
    matches_by_doc = (
        matched.where("is_whole OR license IS NOT NULL")
        .groupBy(KEY_COLUMNS)
        .agg(
            expr("collect_set(license) FILTER (WHERE is_whole) AS of_whole"),
            expr("collect_set(license) FILTER (WHERE NOT is_whole) AS of_lines"),
            expr("max(digest) FILTER (WHERE is_whole) AS digest"),
        )
    )
    return texts.join(matches_by_doc, KEY_COLUMNS).selectExpr(
        "row.doc_id",
        "sort_array(if(size(of_whole) > 0, of_whole, of_lines)) AS licenses",
        "size(of_whole) > 0 AS is_license_text",
        "digest",
    )


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Convert a table of `license` and `text` to one of `license` and `digest`, dropping texts with no words."""
    normalized = licenses.select(
        "license", _join_lines(normalize_lines(text_column())).alias("text")
    )
    return normalized.where("trim(text) != ''").select("license", _digest("text"))


def normalize_lines(text: Column) -> Column:
    """Lowercase the text, standardize spelling, and strip punctuation, list markers and copyright statements.

    Line breaks are preserved, text after a statement starts a new line, and every word has a space on both sides.
    """
    text = lower(coalesce(text, lit("")))
    text = regexp_replace(
        regexp_replace(text, COPYRIGHT_STATEMENT_PATTERN, "\n$1\n"),
        LIST_MARKER_PATTERN,
        "",
    )
    text = replace(replace(text, lit("&"), lit(" and ")), lit("\n"), lit(" \n "))
    return _normalize_spelling(
        regexp_replace(concat(lit(" "), text, lit(" ")), r"[^\p{L}\p{N}\n]+", " ")
    )


def _join_lines(lines: Column) -> Column:
    """Join normalized lines into one text, normalizing any two-word variants that spanned a line break."""
    joined = _normalize_spelling(regexp_replace(lines, "\n[ \n]*", ""), min_words=2)
    return regexp_replace(joined, LEADING_RIGHTS_RESERVED_PATTERN, "$1")


def _normalize_spelling(text: Column, min_words: int = 1) -> Column:
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        if len(variant.split()) >= min_words:
            text = replace(text, lit(f" {variant} "), lit(f" {standard} "))
    return text


def _digest(column_name: str) -> Column:
    return sha2(column_name, 256).alias("digest")
