"""SQL expression builders and helpers for URLs."""

from urllib.parse import urlsplit

from rolemart.functions import literal


def origin(url: str) -> str:
    """Return the scheme and host of a URL, without a trailing slash."""
    parts = urlsplit(url)
    return f"{parts.scheme}://{parts.netloc}"


def absolute_url(base_url: str, href: str) -> str:
    """Build SQL that resolves ``href`` against the root of ``base_url``. A null or empty ``href`` yields null."""
    root = literal(origin(base_url))
    scheme = literal(f"{urlsplit(base_url).scheme}:")
    path = rf"regexp_extract({href}, r'\A/?([^?#]*)')"
    query_and_fragment = f"regexp_extract({href}, '(?s)[?#].*', 0)"
    return rf"""CASE
        WHEN startswith({href}, '//') THEN {scheme} || {href}
        WHEN startswith({href}, '/') AND NOT contains({href}, '/.') THEN {root} || {href}
        WHEN left({href}, 1) IN ('?', '#') THEN {root} || {href}
        WHEN {href} RLIKE r'\A[A-Za-z][A-Za-z0-9+.-]*:' THEN {href}
        WHEN {href} != '' THEN {root} || {_remove_dot_segments(path)} || {query_and_fragment}
    END"""


def last_segment(url: str) -> str:
    """Build SQL that extracts the text after the last slash, ignoring trailing slashes."""
    return f"substring_index(trim(TRAILING '/' FROM {url}), '/', -1)"


def _remove_dot_segments(path: str) -> str:
    """Build SQL that resolves the ``.`` and ``..`` segments of ``path``, relative to the root."""
    segments = rf"split(regexp_replace({path}, r'(?<![^/])(\.\.?)\z', '$1/'), '/')"
    return rf"""aggregate({segments}, '', (walked, segment) -> CASE segment
        WHEN '.' THEN walked
        WHEN '..' THEN regexp_replace(walked, r'/[^/]*\z', '')
        ELSE walked || '/' || segment
    END)"""
