"""Licence detection by hashing normalised text, using only Spark built-in functions.

Normalisation broadly follows the SPDX matching guidelines: text is lowercased, punctuation, whitespace, list
markers and copyright lines are removed, and equivalent spellings are unified. The SHA-256 digest is then joined
to those of known licences, so matching is exact rather than fuzzy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, create_local_dataframe
from tablewash.functions.sql import Sql, pushdown_barrier, is_in, literal
from tablewash.llm.license_texts import iter_license_texts
from tablewash.operators.skew import lookup_join, materialize

# Maps spelling variants found in licences to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Require a symbol or year to follow, since wrapped licence lines can start with "copyright notice" or "(c) You must".
_COPYRIGHT_LINE = r"\A[^\p{L}\p{N}©]*+(?:©|c\)\s*+(?:\d{4}|copyright)|copyright[\s:]*+(?:\(c\)|©|\d{4}|[\[<{]))"
_LIST_MARKER = r"\A[^\p{L}\p{N}]*+(?:\d{1,2}|[a-h])[.)]\s"
_NOT_WORD = r"[^\p{L}\p{N}]+"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Find the known licences in each document. ``catalogue`` (``license_id``, ``text``) replaces the default list.

    The full text is looked up, as is each whole paragraph and line, since a licence is often a notice embedded
    in other text. Returns ``doc_id``, the ``digest`` of the normalised text, the sorted ``licenses`` found, and
    ``is_license_text``: whether the full text is a licence. If so, sample notices within it are ignored.

    Null, empty and blank texts get the digest of the empty string and no licences. Rows are deduplicated by id
    (including null) and digest; empty input returns no rows. Catalogue rows with a null id or no words are
    ignored, and a text listed under several ids matches all of them. Texts are never truncated, and other
    columns are ignored regardless of name.
    """
    if catalogue is None:
        catalogue = create_local_dataframe(
            docs.sparkSession, iter_license_texts(), "license_id string, text string"
        )
    variants = _normalize_texts(catalogue, "license_id").where(
        "license_id IS NOT NULL AND entire != ''"
    )
    known_digests = materialize(
        variants.selectExpr("license_id", "sha2(entire, 256) AS part_digest").distinct()
    )

    parts = _normalize_texts(docs, "doc_id").selectExpr(
        "doc_id", "sha2(entire, 256) AS digest", "entire", "parts"
    )
    parts = parts.selectExpr(
        "doc_id",
        "digest",
        "posexplode(array_union(array(entire), parts)) AS (place, part)",
    )
    hashed = parts.selectExpr(
        "doc_id",
        "digest",
        "place",
        "IF(place = 0, digest, sha2(part, 256)) AS part_digest",
    )
    joined = lookup_join(hashed, known_digests, ["part_digest"]).where(
        "place = 0 OR license_id IS NOT NULL"
    )
    full_text_matches = "collect_set(IF(place = 0, license_id, NULL))"
    return aggregate(
        joined,
        ["doc_id", "digest"],
        f"array_sort(IF(size({full_text_matches}) > 0, {full_text_matches}, collect_set(license_id))) AS licenses",
        "bool_or(place = 0 AND license_id IS NOT NULL) AS is_license_text",
    )


def _normalize_texts(texts: DataFrame, key: str) -> DataFrame:
    """Normalise each ``text``, returning the full text as ``entire`` and its paragraphs and lines as ``parts``."""
    lowercased = (
        "replace(lower(make_valid_utf8(coalesce(string(text), ''))), '&', ' and ')"
    )
    lines = f"transform(split({lowercased}, {literal(chr(10))}), line -> {_normalize_line('line')})"
    # Normalised lines contain no spaces, so a space can replace empty lines as the paragraph delimiter.
    paragraphs = f"split(array_join(transform({_drop_copyright_lines('lines')}, line -> IF(line = '', ' ', line)), ''), ' ')"
    full_text = f"coalesce(nullif(array_join({_drop_copyright_lines('lines')}, ''), ''), array_join(lines, ''))"
    normalized = texts.selectExpr(key, f"{pushdown_barrier(lines)} AS lines")
    return normalized.selectExpr(
        key,
        f"{full_text} AS entire",
        f"array_compact(concat({paragraphs}, lines)) AS parts",
    )


def _normalize_line(line: Sql) -> Sql:
    """Build SQL that concatenates the normalised words of a lowercase line.

    A copyright line is reduced to its "all rights reserved" notice, or to null if it has none.
    """
    pairs = ", ".join(
        literal(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair
    )
    canonical_word = f"IF({is_in('word', map(literal, EQUIVALENT_SPELLINGS))}, map({pairs})[word], word)"
    words = f"split(regexp_replace({line}, {literal(_LIST_MARKER)}, ''), {literal(_NOT_WORD)})"
    rights_reserved = (
        f"IF(contains({line}, 'all rights reserved'), '{_RIGHTS_RESERVED_TEXT}', NULL)"
    )
    joined = f"array_join(transform({words}, word -> {canonical_word}), '')"
    return f"IF({line} RLIKE {literal(_COPYRIGHT_LINE)}, {rights_reserved}, {joined})"


def _drop_copyright_lines(lines: Sql) -> Sql:
    """Filter out copyright lines and "all rights reserved", which counts as one when other text is present."""
    return f"filter({lines}, line -> line != '{_RIGHTS_RESERVED_TEXT}')"
