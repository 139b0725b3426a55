"""Column expressions that extract text and metadata from HTML and URLs without failing on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)(?=[\s>]).*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY_PATTERN = r"<[/!?A-Za-z][^<>]*>|&#?\w{1,32};"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Registered domain: one label followed by a TLD or a country-code suffix such as .co.uk or .com.au.
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*)$"
)


def extract_visible_text(html: Column) -> Column:
    """Extract page text without scripts, styles, comments, menus and footers. Tags and entities become spaces."""
    return F.regexp_replace(
        F.regexp_replace(html, _BOILERPLATE_PATTERN, " "), _TAG_OR_ENTITY_PATTERN, " "
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the lowercase language code, without its region, from `<html lang>`. Return null if absent."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, or null if there is none. The URL scheme is optional."""
    return F.nullif(
        F.btrim(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(".")), F.lit("")
    )


def extract_domain(host: Column) -> Column:
    """Extract the registered domain. Single-label hostnames and IP addresses are returned unchanged."""
    return F.coalesce(
        F.nullif(F.regexp_extract(host, _DOMAIN_PATTERN, 0), F.lit("")), host
    )


def extract_tld(domain: Column) -> Column:
    """Extract the top-level domain, or an empty string for single-label hostnames and IP addresses."""
    return F.regexp_extract(domain, r"\.([a-z][^.]*)$", 1)
