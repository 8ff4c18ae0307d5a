"""ISO 8601 date and timestamp expressions. Day boundaries are UTC, and invalid input returns null, not an error."""

from rolemart.functions import literal

_SECONDS_PER_DAY = 86_400

# ISO 8601 in basic or extended format, from a year alone to a timestamp with fractional seconds and a UTC offset.
_HOUR, _SIXTY = r"(?:[01]\d|2[0-3])", r"[0-5]\d"
_OFFSET = rf"[+-](?:(?:0\d|1[0-7])(?::?{_SIXTY})?|18(?::?00)?)"
_SECOND = rf"\k<colon>(?<second>{_SIXTY})(?:[.,](?<part>\d+))?"
_TIME = rf"[T ](?<hour>{_HOUR})(?:(?<colon>:?)(?<minute>{_SIXTY})(?:{_SECOND})?)?"
_DAY = rf"\k<dash>(?<day>\d\d)(?:{_TIME}(?:Z|(?<offset>{_OFFSET}))?)?"
_ISO_PATTERN = (
    rf"\A(?!\d{{6}}\z)(?<year>\d{{4}})(?:(?<dash>-?)(?<month>\d\d)(?:{_DAY})?)?\z"
)
# Common formats that Spark can cast without normalization.
_DATE_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\d"
_FULL_TIMESTAMP_PATTERN = (
    rf"{_DATE_PREFIX_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|{_OFFSET})\z"
)
# A missing component leaves adjacent separators in the normalized string. These replacements fill in its default.
_MISSING_PART_DEFAULTS = {
    "--": "-01-",
    "-T": "-01T",
    "T:": "T00:",
    "::": ":00:",
    ":.": ":00.",
}


def iso_date(text: str) -> str:
    """Parse an ISO string as a date. A year and month with no day default to the first of the month."""
    return f"try_cast({_normalize_iso_timestamp(text, usual=rf'{_DATE_PREFIX_PATTERN}\z')} AS date)"


def iso_instant(text: str) -> str:
    """Parse an ISO string as a timestamp, assuming UTC if it has no offset."""
    return f"try_cast({_normalize_iso_timestamp(text, usual=_FULL_TIMESTAMP_PATTERN)} AS timestamp_ltz)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def _normalize_iso_timestamp(text: str, usual: str) -> str:
    """Expand an ISO string to a full timestamp. Input matching ``usual`` is unchanged; non-ISO input returns null."""
    template = (
        "${year}-${month}-${day}T${hour}:${minute}:${second}.${part}0 UTC${offset}"
    )
    normalized = f"regexp_replace({text}, {literal(_ISO_PATTERN)}, {literal(template)})"
    for separators, replacement in _MISSING_PART_DEFAULTS.items():
        normalized = f"replace({normalized}, '{separators}', '{replacement}')"
    return f"CASE WHEN {text} RLIKE {literal(usual)} THEN {text} WHEN {text} RLIKE {literal(_ISO_PATTERN)} THEN {normalized} END"
