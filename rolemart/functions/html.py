"""Expressions for extracting links, script blocks and text from HTML.

Each function scans the page once from left to right, consuming comments, scripts and tags as whole tokens so that
markup embedded in them is never matched. Quantifiers are possessive, which avoids backtracking and stack overflows
on pages of any length. An unterminated tag is treated as text and is also consumed as a single token.
"""

import json
import re
from html.entities import html5

from rolemart.functions import literal

# Java regex patterns for HTML tokens. A tag ends at the first ">" outside a quoted attribute value.
_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"(?>[\s/]*+[^\s/<>=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+)"
_TAG_BODY = rf"(?:[^<>=]+|=\s*+(?>{_ATTRIBUTE_VALUE}))*+"
_REST_OF_TAG = f"{_TAG_BODY}>"
# A "<" that does not start valid markup, plus the characters scanned to determine that.
_INCOMPLETE_TAG = rf"<(?:/?[A-Za-z]{_TAG_BODY})?+"
_SCRIPT_TAG = rf"<(?i:script){_NAME_END}{_REST_OF_TAG}"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"


def _raw_text_pattern(tag_name: str) -> str:
    """Build a regex for script or style content, where everything up to the closing tag is raw text."""
    return rf"(?:[^<]+|<(?!/(?i:{tag_name}){_NAME_END}))*+"


def _raw_element_pattern(tag_name: str) -> str:
    return rf"<(?i:{tag_name}){_NAME_END}{_REST_OF_TAG}{_raw_text_pattern(tag_name)}(?:<[^>]*+>?)?"


# One complete non-text token: a comment, script, style, tag or declaration.
_MARKUP = "|".join(
    [
        _COMMENT,
        _raw_element_pattern("script"),
        _raw_element_pattern("style"),
        rf"</?[A-Za-z]{_REST_OF_TAG}",
        r"<[!?][^<>]*+>",
    ]
)

# All named HTML entities, sorted by code point: map lookups are linear scans, and low code points are the most common.
_ENTITIES = {
    f"&{name}": text for name, text in sorted(html5.items(), key=lambda entry: entry[1])
}
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
# HTML decodes numeric references to control codes 128 to 159 as Windows-1252.
_CP1252_REPLACEMENTS = {
    chr(code): text
    for code in range(128, 160)
    if (text := bytes([code]).decode("cp1252", "ignore"))
}
_UNICODE_SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))


def extract_hrefs(html: str, css_class: str) -> str:
    """Extract the decoded ``href`` of each anchor with the CSS class, in page order. Skip anchors without one."""
    anchor_pattern = _anchor_start_pattern(css_class)
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    href_lookahead = (
        rf"(?={_ATTRIBUTE}*?[\s/]*+(?i:href)(?:\s*+=\s*+{value_pattern}|(?=[\s/>])))"
    )
    pattern = rf"(?s)\G{_skip_to_pattern(anchor_pattern + _REST_OF_TAG)}<[aA]{href_lookahead}{_REST_OF_TAG}"
    return f"transform({_regexp_extract_all(html, pattern)}, target -> {decode_entities('target', in_attribute=True)})"


def has_link(html: str, css_class: str) -> str:
    """Check whether the page has an anchor with the CSS class and an ``href``."""
    pattern = (
        rf"(?s)\A{_skip_to_pattern(_anchor_start_pattern(css_class) + _REST_OF_TAG)}<"
    )
    return f"({html} RLIKE {literal(pattern)})"


def scripts(html: str) -> str:
    """Extract every script on the page as its opening tag followed by its content."""
    return _regexp_extract_all(
        html,
        rf"(?s)\G{_skip_to_pattern(_SCRIPT_TAG)}({_SCRIPT_TAG}{_raw_text_pattern('script')})",
    )


def script_content(script_array: str, attributes: dict[str, str]) -> str:
    """Return the raw content of the first script with the given attribute values, or null if missing or empty."""
    tag_pattern = r"\A<(?i:script)" + "".join(
        _attribute_lookahead(name, value) for name, value in attributes.items()
    )
    first_match = f"slice(filter({script_array}, script -> script RLIKE {literal(tag_pattern)}), 1, 1)"
    content = f"regexp_replace(script, {literal(rf'\A{_SCRIPT_TAG}')}, '')"
    return f"get(array_remove(transform({first_match}, script -> {content}), ''), 0)"


def html_to_text(html: str) -> str:
    """Return one decoded, trimmed line per non-blank text node, or null if the HTML is null or empty."""
    nodes = _regexp_extract_all(
        html, rf"(?s)\G(?>{_MARKUP})*+((?:[^<]+|(?!{_MARKUP}){_INCOMPLETE_TAG})++)"
    )
    lines = f"transform({nodes}, node -> btrim({decode_entities('node')}, {literal(_UNICODE_SPACES)}))"
    return rf"IF({html} != '', array_join(array_remove({lines}, ''), '\n'), NULL)"


def decode_entities(text: str, in_attribute: bool = False) -> str:
    """Decode HTML entities in a single pass. Unknown entities are left unchanged.

    In an attribute, a named entity with no semicolon is not decoded if followed by a letter, digit or ``=``, which
    keeps ``?a=1&copy=2`` intact.
    """
    legacy_pattern = f"(?:{_LEGACY_ENTITY_NAMES})" + (
        "(?![A-Za-z0-9=])" if in_attribute else ""
    )
    entity_pattern = (
        rf"&(?:#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++;|{legacy_pattern})"
    )
    entity_map = f"from_json({literal(json.dumps(_ENTITIES))}, 'map<string, string>')"
    decoded = f"""CASE
        WHEN startswith(piece, '&#') THEN {_decode_numeric_entity("piece")}
        WHEN startswith(piece, '&') THEN coalesce(try_element_at({entity_map}, piece), piece)
        ELSE piece
    END"""
    tokens = f"transform({_regexp_extract_all(text, f'({entity_pattern}|[^&]++|&)')}, piece -> {decoded})"
    return f"IF(contains({text}, '&'), array_join({tokens}, ''), {text})"


def _decode_numeric_entity(entity: str) -> str:
    parsed_hex = (
        rf"conv(regexp_extract({entity}, r'#[xX]0*([0-9A-Fa-f]{{1,6}});?\z'), 16, 10)"
    )
    code_point = f"try_cast(coalesce({parsed_hex}, regexp_extract({entity}, '#([0-9]+)')) AS int)"
    # Prepend a byte order mark so that a reference to U+FEFF is not itself stripped as a BOM.
    character = f"decode(unhex(format_string('0000FEFF%08X', {code_point})), 'UTF-32')"
    return f"""IF(
        {code_point} BETWEEN 1 AND {0x10FFFF} AND {code_point} NOT BETWEEN {0xD800} AND {0xDFFF},
        translate({character}, '{"".join(_CP1252_REPLACEMENTS)}', '{"".join(_CP1252_REPLACEMENTS.values())}'),
        '\N{REPLACEMENT CHARACTER}'
    )"""


def _regexp_extract_all(text: str, pattern: str) -> str:
    """Extract the first capture group from every match."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 1)"


def _anchor_start_pattern(css_class: str) -> str:
    """Build a regex for the ``<a`` of an anchor with the CSS class and an ``href``."""
    has_href = rf"(?={_ATTRIBUTE}*?[\s/]*+(?i:href)(?=[\s/>=]))"
    return rf"<[aA]{_NAME_END}{_attribute_lookahead('class', css_class, among_others=True)}{has_href}"


def _skip_to_pattern(target_pattern: str) -> str:
    """Build a regex that consumes text and markup up to the next match of ``target_pattern``."""
    return rf"(?:[^<]+|(?!{target_pattern})(?>{_MARKUP}|{_INCOMPLETE_TAG}))*+"


def _attribute_lookahead(name: str, value: str, among_others: bool = False) -> str:
    """Build a lookahead, placed after the tag name, that requires an attribute with the given value.

    With ``among_others``, the value may be one of several whitespace-separated tokens.
    """
    escaped = re.escape(value)
    quoted_patterns = [
        (
            rf"{quote}(?>(?:[^{quote}]*?\s)?{escaped}(?=[\s{quote}]))[^{quote}]*+{quote}"
            if among_others
            else f"{quote}{escaped}{quote}"
        )
        for quote in "\"'"
    ]
    return rf"(?={_ATTRIBUTE}*?[\s/]*+(?i:{re.escape(name)})\s*+=\s*+(?:{'|'.join(quoted_patterns)}|{escaped}(?=[\s>])))"
