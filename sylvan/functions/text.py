"""Text column functions shared by the operators and writers.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five XML special characters and their entities, '&' first when escaping.
XML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"))


def xml_escape(c: Column) -> Column:
    """Escape the five XML special characters of a text column."""
    for raw, esc in XML_ENTITIES:
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def xml_unescape(c: Column) -> Column:
    """Undo ``xml_escape`` ('&' last)."""
    for raw, esc in reversed(XML_ENTITIES):
        c = F.replace(c, F.lit(esc), F.lit(raw))
    return c


def trim_spaces(c: Column) -> Column:
    """Remove ASCII spaces (only) from both ends."""
    return F.regexp_replace(c, "^ +| +$", "")


def title_case(word: Column) -> Column:
    """Capitalise each run of letters and lower-case the rest (``smith-jones`` -> ``Smith-Jones``)."""
    runs = F.regexp_extract_all(word, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(r.substr(F.lit(2), F.length(r))))
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def person_parts(name: Column) -> tuple[Column, Column]:
    """Family and given names: the last space-separated token, title-cased, and the
    rest joined by spaces with a space after every dot."""
    tokens = F.split(F.trim(name), " ")
    family = title_case(F.element_at(tokens, -1))
    given = F.replace(F.array_join(F.slice(tokens, 1, F.size(tokens) - 1), " "), F.lit("."), F.lit(". "))
    return family, given


def bare_doi(uri: Column) -> Column:
    """The DOI (from ``10.`` on) of a URI whose host is doi.org in any case, else NULL."""
    doi = F.regexp_extract(uri, r"(?i)^[a-z][a-z0-9+.-]*://doi\.org/.*?(10\..*)$", 1)
    return F.when(doi != "", doi)


def safe_file_name(c: Column) -> Column:
    """A file-name-safe form: reserved characters, controls and spaces become ``_``."""
    return F.regexp_replace(c, r"[\\/:*?\"<>|\x00-\x1f\s]", "_")
