"""Expressions for text normalization, tokenization and hash keys."""

from rolemart.functions import literal

# Delimiter between the components of a hash key.
_KEY_SEPARATOR = "||"


def normalize_whitespace(text: str) -> str:
    """Collapse each run of ASCII whitespace to one space and trim both ends. Non-breaking spaces are preserved."""
    return rf"trim(regexp_replace({text}, r'\s+', ' '))"


def clean_text(text: str) -> str:
    """Normalize whitespace, returning null if the result is empty."""
    return f"nullif({normalize_whitespace(text)}, '')"


def normalize(text: str) -> str:
    """Clean and lowercase text for name comparison."""
    return f"lower({clean_text(text)})"


def words(text: str) -> str:
    """Split cleaned text on spaces into case-folded tokens. Null input returns an empty array."""
    return f"coalesce(split(lower(upper({text})), ' '), array())"


def hash_key(*parts: str) -> str:
    """Return the SHA-256 hex digest of the delimited parts, or null if any part is null."""
    return f"sha2(concat({f', {literal(_KEY_SEPARATOR)}, '.join(parts)}), 256)"
