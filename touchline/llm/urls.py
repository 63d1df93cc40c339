"""Column expressions for parsing URLs and extracting canonical and redirect targets from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.documents import WHITE_SPACE, ascii_lower

_ABSOLUTE_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_URL_REFERENCE_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)([^#]*)"

# Comments and scripts are matched only so that the tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)\Alink.*\srel\s*=\s*(?:["'](?:[^"']*\s)?)?canonical\b"""
)
_META_REFRESH_PATTERN = r"""(?is)\Ameta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_REFRESH_TARGET_PATTERN = r"""(?is)\A[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def _extract_url_part(url: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), pattern, group)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return ascii_lower(_extract_url_part(url, _ABSOLUTE_URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty for a null URL or one without `://`."""
    return _extract_url_part(url, _ABSOLUTE_URL_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Normalize to `://host/path?query`, dropping scheme and fragment; null if there is no host."""
    return _build_normalized_url(
        url_host(url), url_path(url), _extract_url_part(url, _ABSOLUTE_URL_PATTERN, 3)
    )


def _build_normalized_url(host: Column, path: Column, query: Column) -> Column:
    path_or_root = F.coalesce(F.nullif(path, F.lit("")), F.lit("/"))
    return F.concat(F.lit("://"), F.nullif(host, F.lit("")), path_or_root, query)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against `base` (RFC 3986) to a normalized URL; null if it has no host."""
    scheme, authority, path, query = (
        _extract_url_part(reference, _URL_REFERENCE_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    overrides_host = (scheme != "") | (authority != "")
    host = F.when(overrides_host, ascii_lower(F.substr(authority, F.lit(3)))).otherwise(
        url_host(base)
    )
    base_dir = F.concat(
        F.lit("/"), F.regexp_extract(url_path(base), r"(?s)\A/(.*/)", 1)
    )
    merged_path = (
        F.when(overrides_host | path.startswith("/"), path)
        .when(path == "", url_path(base))
        .otherwise(F.concat(base_dir, path))
    )
    is_same_document = ~overrides_host & (path == "") & (query == "")
    query = F.when(
        is_same_document, _extract_url_part(base, _ABSOLUTE_URL_PATTERN, 3)
    ).otherwise(query)
    return _build_normalized_url(host, _remove_dot_segments(merged_path), query)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def extract_alias_urls(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta-refresh redirects."""

    def extract_target(tag: Column) -> Column:
        redirect = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        target = F.when(
            tag.rlike(_CANONICAL_LINK_PATTERN), _extract_attribute(tag, "href")
        )
        target = F.replace(
            target.when(tag.rlike(_META_REFRESH_PATTERN), redirect),
            F.lit("&amp;"),
            F.lit("&"),
        )
        return F.btrim(target, F.lit(WHITE_SPACE))

    tags = F.regexp_extract_all(html, F.lit(_HEAD_TAGS_PATTERN), 1)
    return F.filter(
        F.transform(tags, extract_target), lambda reference: reference != ""
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    """Extract a double-quoted, single-quoted or unquoted attribute value; empty if missing."""
    pattern = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))"""
    return F.concat(*(F.regexp_extract(tag, pattern, group) for group in (1, 2, 3)))
