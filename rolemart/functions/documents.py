"""Parsing and strictly typed field access for JSON documents with unreliable schemas.

Spark's JSON parser coerces any value to fit a string field, so it can't distinguish ``"7"`` from ``7``. The VARIANT
type can, but parsing a page with it takes over 50% longer. Instead, each document is first *marked* by inserting a
space after every quote. After a closing quote this is just whitespace; after an opening quote it prefixes the string.

In this module a *value* is the parser's string output: either a string with its leading space, or the JSON text of a
number, boolean, array or object. It is null if the field is missing or ``null``. Each ``as_`` function returns null
unless the value has the requested type, so a null result for a non-null value indicates a type mismatch.
"""

from rolemart.functions import literal
from rolemart.functions.dates import iso_date, iso_instant

# Expected document structure: a dict for an object, a single-element list for an array, or None for a leaf value.
type Shape = dict[str, Shape] | list[Shape] | None

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"
# Values treated as missing when a fallback is available: the empty string, false, zero and empty containers.
_FALSY_VALUES = (" ", "false", "0", "0.0", "-0.0", "[]", "{}")
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def marked(text: str) -> str:
    """Prefix every JSON string, including keys, with a space. The result is valid JSON if and only if the input is."""
    for old, new in ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" ')):
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def parse_json_object(document: str, shape: dict[str, Shape]) -> str:
    """Parse a marked document into ``{items, unread}``; ``items[0]`` holds the ``shape`` fields, null on a mismatch.

    The parser stops after the first value, so the document is wrapped in an array with a trailing sentinel to force
    it to consume the entire input.
    """
    schema = (
        f"items array<struct<{_struct_fields_ddl(shape)}, end boolean>>, unread string"
    )
    return f"""from_json('{{"items":[' || {document} || ',{{"end":true}}]}}', '{schema}', {_STRICT_JSON_OPTIONS})"""


def document_status(document: str, parsed: str) -> str:
    """Return ``missing``, ``malformed``, ``not_object`` or ``ok``. Only documents that fail the schema are reparsed."""
    return rf"""CASE
        WHEN {document} IS NULL THEN 'missing'
        WHEN {parsed}.unread IS NULL AND get({parsed}.items, 0) IS NOT NULL AND get({parsed}.items, 1).end THEN 'ok'
        WHEN get(from_json('[' || {document} || ',"end"]', 'array<string>', {_STRICT_JSON_OPTIONS}), 1) = 'end'
            THEN IF({document} RLIKE r'\A\s*\{{', 'ok', 'not_object')
        ELSE 'malformed'
    END"""


def member(path: str) -> str:
    """Access a nested field by its ``column.field.field`` path, where the column holds a parsed, marked object."""
    column, *fields = path.split(".")
    return ".".join([column, *(f"` {field}`" for field in fields)])


def has_field(document: str, path: str) -> str:
    """Check whether a marked document has a field at the dotted path, even a null one. Reparses the document."""
    *parents, name = path.split(".")
    for parent in parents:
        document = (
            f"from_json({document}, '{_struct_fields_ddl({parent: None})}').` {parent}`"
        )
    return f"array_contains(json_object_keys({document}), ' {name}')"


def object_fields(value: str, *names: str) -> str:
    """Parse a JSON object into a struct of the named fields. Return null for any other type."""
    parsed = f"from_json({value}, '{_struct_fields_ddl(dict.fromkeys(names))}', {_STRICT_JSON_OPTIONS})"
    unmarked_schema = f"struct<{', '.join(f'`{name}` string' for name in names)}>"
    return f"IF(startswith({value}, '{{'), cast({parsed} AS {unmarked_schema}), NULL)"


def array_elements(value: str) -> str:
    """Parse a JSON array into its elements. Return null for any other type."""
    return f"IF(startswith({value}, '['), from_json({value}, 'array<string>', {_STRICT_JSON_OPTIONS}), NULL)"


def is_truthy(value: str) -> str:
    """Check whether a value is present and is not empty, ``false`` or 0."""
    return f"{value} NOT IN ({', '.join(map(literal, _FALSY_VALUES))})"


def first_truthy(value: str, *fallbacks: str) -> str:
    """Return the first truthy value, or the last value if none is truthy."""
    return (
        f"IF({is_truthy(value)}, {value}, {first_truthy(*fallbacks)})"
        if fallbacks
        else value
    )


def as_text(value: str) -> str:
    return f"IF(startswith({value}, ' '), substr({value}, 2), NULL)"


def as_boolean(value: str) -> str:
    return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_integer(value: str) -> str:
    return f"try_cast({_if_number(value)} AS bigint)"


def as_amount(value: str) -> str:
    return f"try_cast({_if_number(value)} AS double)"


def as_identifier(value: str) -> str:
    """Read a string or numeric value as a string."""
    return f"coalesce({as_text(value)}, {_if_number(value)})"


def as_date(value: str) -> str:
    """Parse a date in YYYY-MM-DD format."""
    return (
        f"IF(length({value}) = length(' YYYY-MM-DD'), {iso_date(as_text(value))}, NULL)"
    )


def as_instant(value: str) -> str:
    """Parse an ISO timestamp that includes at least a full date."""
    return f"IF(length({value}) >= length(' YYYY-MM-DD'), {iso_instant(as_text(value))}, NULL)"


def to_json_text(value: str) -> str:
    """Serialize to single-line JSON, preserving null fields, non-ASCII text and microsecond timestamp precision."""
    options = f"map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', {literal(_TIMESTAMP_FORMAT)})"
    return f"to_json({value}, {options})"


def _if_number(value: str) -> str:
    """Return the value if it is numeric, else null. Only numbers start with a character from ``-`` to ``9``."""
    return f"IF({value} >= '-' AND {value} < ':', {value}, NULL)"


def _struct_fields_ddl(shape: dict[str, Shape]) -> str:
    return ", ".join(
        f"` {name}` {_sql_type(field_shape)}" for name, field_shape in shape.items()
    )


def _sql_type(shape: Shape) -> str:
    if isinstance(shape, dict):
        return f"struct<{_struct_fields_ddl(shape)}>"
    return f"array<{_sql_type(*shape)}>" if shape else "string"
