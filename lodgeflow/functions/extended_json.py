"""Convert between Extended JSON and typed columns.

Extended JSON wraps types that plain JSON cannot represent: ``{"$numberDecimal": "80.00"}``,
``{"$date": "2024-01-02T14:00:00Z"}``. A field may have several representations, so documents are
parsed to Spark's ``variant`` type and each value is decoded according to a declared schema.

Expressions are built as SQL strings. A full listing needs hundreds of them, and a string is sent
to Spark in one call instead of one call per expression.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lodgeflow.functions.amounts import parse_amount_sql
from lodgeflow.functions.text import sql_literal
from lodgeflow.functions.times import EPOCH_SQL
from lodgeflow.schema import AMOUNT

# Accepted type wrappers for each kind of value.
_AMOUNT_WRAPPERS = ("$numberDecimal", "$numberDouble", "$numberLong", "$numberInt")
_INTEGER_WRAPPERS = ("$numberInt", "$numberLong")
_KEY_WRAPPERS = ("$oid", "$numberLong", "$numberInt")

_INTEGER_PATTERN = r"^-?\d++\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d++)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999

# Variants are lossy for some numbers: those with an exponent or very many digits are rounded to a
# double, and 12.0 is serialized as 12. Such numbers are parsed as strings enclosed in this marker
# (Unicode noncharacters, reserved for internal use) and restored verbatim on serialization.
NUMBER_MARKER = "\ufdd0\ufdef\ufdd1"

_LOSSY_NUMBER_PRECHECK_PATTERN = r"\d(?:(?:[eE][+-]?\d++|\.0++)[\s,}\]]|[\d.]{36})"
_LOSSY_NUMBER_PATTERN = (
    r"(?=[\d.-]*+[eE]|[\d-]*+\.0++(?!\d)|[\d.-]{38})"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
)
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LOSSY_NUMBER_PATTERN})[\d.eE+-]++)*+)({_LOSSY_NUMBER_PATTERN})'

# Up to this size, a well-formed document always fits in a variant.
SAFE_DOCUMENT_BYTES = 16 << 20

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_strict(json_col: str) -> Column:
    """Parse ``json_col`` as a variant; return null unless it contains exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, this parses
    ``[text, hash of text]`` and checks that the second element is the sentinel hash. A
    well-formed object that is too large for a variant fails the job.
    """
    sentinel = f"xxhash64({json_col})"
    parsed = (
        f"try_parse_json(concat('[', {_mark_numbers(json_col)}, ',', {sentinel}, ']'))"
    )
    is_valid = f"try_variant_get(pair, '$[1]', 'bigint') = {sentinel}"
    fallback = _null_or_size_error(f"concat('[', {json_col}, ']')")
    return F.expr(
        f"transform(array({parsed}), pair -> IF({is_valid}, variant_get(pair, '$[0]'), {fallback}))[0]"
    )


def parse_documents(json_col: str) -> Column:
    """Parse ``json_col`` as a single JSON array of objects; return null for anything else.

    Each element becomes a separate variant, so the variant size limit applies per document rather
    than to the array. A document that exceeds the limit fails the job.
    """
    parsed = _parse_array_strict(_mark_numbers(json_col), json_col, "variant")
    is_valid = (
        f"try_variant_get(get(get(pair, 1), 0), '$.seal', 'bigint') <=> xxhash64({json_col})"
        f" AND forall(pair[0], item -> {_is_object('item')})"
    )
    fallback = f"IF(pair IS NULL, {_null_or_size_error(json_col)}, NULL)"
    return F.expr(
        f"transform(array({parsed}), pair -> IF({is_valid}, pair[0], {fallback}))[0]"
    )


def parse_trusted_json(json_col: str) -> Column:
    """Parse JSON written by this library as a variant; malformed input fails the job."""
    return F.expr(f"parse_json({_mark_numbers(json_col)})")


def is_object(value: str) -> Column:
    """Check whether the variant is a JSON object."""
    return F.expr(_is_object(value))


def members(value: str, *path: str) -> Column:
    """Return the object at ``path`` as a map of variants, or null if it is not an object."""
    return F.expr(f"try_cast({_get_path(value, *path)} AS map<string,variant>)")


def get_array_elements(value: str, *path: str) -> Column:
    """Return the array at ``path`` as an array of variants, or null if it is not an array."""
    return F.expr(_cast_to_array(_get_path(value, *path)))


def get_numeric_array(value: str, *path: str) -> Column:
    """Return the array at ``path`` as doubles; quoted, wrapped or non-numeric elements are null."""
    number = f"try_cast({_strip_number_markers('to_json(item)')} AS double)"
    return F.expr(
        f"transform({_cast_to_array(_get_path(value, *path))}, item -> {number})"
    )


def extract_document_key(document: str) -> Column:
    """Return ``_id`` as text if it is a non-empty string or integer, wrapped or not; else null."""
    candidates = [_get_path(document, "_id", wrapper) for wrapper in _KEY_WRAPPERS] + [
        _get_path(document, "_id")
    ]
    key = f"coalesce({', '.join(candidates)})"
    is_string = f"{_is_variant_type(key, 'STRING')} AND NOT startswith({_cast_to_string(key)}, '{NUMBER_MARKER}')"
    return F.expr(
        f"IF({is_string}, nullif({_cast_to_string(key)}, ''), {_integer_text_or_null(_coalesce_strings([key]))})"
    )


def extract_fields(document: str, field_names: Iterable[str]) -> list[Column]:
    """Extract the named fields as variant columns without decoding them.

    A missing field is SQL null and an explicit null is a variant null, so :func:`to_json_document`
    omits the former and keeps the latter.
    """
    return [
        F.expr(f"{_get_path(document, name)} AS {_quote_identifier(name)}")
        for name in field_names
    ]


def decode(document: str, schema: StructType, strict: bool = False) -> list[Column]:
    """Decode the variant column ``document`` into one typed column per field of ``schema``.

    A missing, null or invalid value becomes null without affecting other values. With
    ``strict``, an invalid value fails the job with an error that includes its path.
    """
    return [
        F.expr(_decode(_get_path(document, f.name), f.dataType, f.name, strict)).alias(
            f.name
        )
        for f in schema
    ]


def encode(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as one Extended JSON document.

    Decimals and timestamps are wrapped at any depth, and timestamps are truncated to milliseconds.
    Null fields are omitted, null array elements are kept, and non-ASCII text is not escaped.
    """
    fields = {f.name: _encode(_quote_identifier(f.name), f.dataType) for f in schema}
    return to_json_document(F.expr(_named_struct(fields)))


def to_json_document(document: Column) -> Column:
    """Serialize a struct or variant to JSON, omitting SQL nulls and preserving numeric literals."""
    json_text = F.to_json(document, {"ignoreNullFields": "true"})
    return F.replace(
        F.replace(json_text, F.lit(f'"{NUMBER_MARKER}')), F.lit(f'{NUMBER_MARKER}"')
    )


def _decode(value: str, data_type: DataType, path: str, strict: bool) -> str:
    if isinstance(data_type, StructType):
        fields = {
            f.name: _decode(
                _get_path(value, f.name), f.dataType, f"{path}.{f.name}", strict
            )
            for f in data_type
        }
        decoded = f"IF({_is_object(value)}, {_named_struct(fields)}, NULL)"
    elif isinstance(data_type, ArrayType):
        item = _decode("item", data_type.elementType, f"{path}[]", strict)
        decoded = f"transform({_cast_to_array(value)}, item -> {item})"
    else:
        decoded = _decode_scalar(value, data_type)
    if not strict:
        return decoded
    message = sql_literal(f"unreadable value at {path}: ")
    error_sql = (
        f"raise_error(concat({message}, {_strip_number_markers(f'to_json({value})')}))"
    )
    return f"IF({value} IS NULL OR is_variant_null({value}), NULL, coalesce({decoded}, {error_sql}))"


def _decode_scalar(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _strip_number_markers(_cast_to_string(value))
    if isinstance(data_type, BooleanType):
        return f"IF({_is_variant_type(value, 'BOOLEAN')}, try_cast({value} AS boolean), NULL)"
    if isinstance(data_type, IntegralType):
        unwrapped = _integer_text_or_null(
            _coalesce_strings(_get_path(value, name) for name in _INTEGER_WRAPPERS)
        )
        digits = f"IF({_is_variant_type(value, 'BIGINT')}, {_cast_to_string(value)}, {unwrapped})"
        return f"try_cast({digits} AS {data_type.simpleString()})"
    if isinstance(data_type, TimestampNTZType):
        return _micros_to_timestamp(_parse_date_micros(value))
    if isinstance(data_type, TimestampType):
        return f"timestamp_micros({_parse_date_micros(value)})"
    number = _coalesce_strings(
        [*(_get_path(value, name) for name in _AMOUNT_WRAPPERS), value]
    )
    if data_type == AMOUNT:
        return parse_amount_sql(number)
    if isinstance(data_type, FractionalType):
        return f"try_cast({number} AS {data_type.simpleString()})"
    if isinstance(data_type, DateType):
        return f"try_cast({_cast_to_string(value)} AS date)"
    if isinstance(data_type, BinaryType):
        return f"try_to_binary({_cast_to_string(value)}, 'base64')"
    raise TypeError(f"cannot read Extended JSON as {data_type.simpleString()}")


def _parse_date_micros(value: str) -> str:
    """Build SQL that parses a ``$date`` wrapper to epoch microseconds.

    Integers are always treated as epoch milliseconds; a cast would interpret ``2019`` as a year.
    """
    date = _get_path(value, "$date")
    digits = _integer_text_or_null(
        _coalesce_strings([_get_path(date, "$numberLong"), date])
    )
    millis = f"try_cast({digits} AS bigint)"
    with_seconds = (
        rf"regexp_replace({_cast_to_string(date)}, r'^.{{16}}(?!:)', '$0:00')"
    )
    return f"""CASE
        WHEN {_cast_to_string(date)} RLIKE r'{_ISO_TIMESTAMP_PATTERN}'
            THEN unix_micros(try_cast({with_seconds} AS timestamp_ltz))
        WHEN {millis} >= {_FIRST_MILLI} AND {millis} <= {_LAST_MILLI} THEN {millis} * 1000
    END"""


def _encode(value: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {_encode('item', data_type.elementType)})"
    if isinstance(data_type, TimestampType):
        return _encode(
            _micros_to_timestamp(f"unix_micros({value})"), TimestampNTZType()
        )
    if isinstance(data_type, StructType):
        fields = {
            f.name: _encode(f"{value}.{_quote_identifier(f.name)}", f.dataType)
            for f in data_type
        }
    elif isinstance(data_type, DecimalType):
        fields = {"$numberDecimal": f"CAST({value} AS string)"}
    elif isinstance(data_type, TimestampNTZType):
        fields = {"$date": _format_iso_timestamp(value)}
    else:
        return value
    return f"IF({value} IS NULL, NULL, {_named_struct(fields)})"


def _format_iso_timestamp(timestamp: str) -> str:
    """Format as ISO 8601 via a string cast, since ``date_format`` uses the session time zone."""
    text = f"CAST({timestamp} AS string)"
    seconds = f"replace(substring_index({text}, '.', 1), ' ', 'T')"
    return f"concat({seconds}, '.', rpad(split_part({text}, '.', 2), 3, '0'), 'Z')"


def _mark_numbers(text: str) -> str:
    replacement = f'$1"{NUMBER_MARKER}$2{NUMBER_MARKER}"'
    marked = f"regexp_replace({text}, r'{_NEXT_LOSSY_NUMBER_PATTERN}', '{replacement}')"
    return f"IF({text} RLIKE r'{_LOSSY_NUMBER_PRECHECK_PATTERN}', {marked}, {text})"


def _strip_number_markers(text: str) -> str:
    for marker in (f'"{NUMBER_MARKER}', f'{NUMBER_MARKER}"', NUMBER_MARKER):
        text = f"replace({text}, '{marker}')"
    return text


def _parse_array_strict(text: str, hash_input: str, element_type: str) -> str:
    with_sentinel = (
        f"""concat('[', {text}, ',[{{"seal":', xxhash64({hash_input}), '}}]]')"""
    )
    return f"from_json({with_sentinel}, 'array<array<{element_type}>>', {_STRICT_JSON_OPTIONS})"


def _null_or_size_error(array: str) -> str:
    """Build SQL for an array that failed variant parsing: null if malformed, else an error."""
    parsed_structs = _parse_array_strict(array, array, "struct<seal: bigint>")
    return f"""IF(
        octet_length({array}) > {SAFE_DOCUMENT_BYTES}
            AND get(get({parsed_structs}, 1), 0).seal = xxhash64({array}),
        raise_error('a well-formed document is too large to read, or repeats a name'), NULL)"""


def _micros_to_timestamp(micros: str) -> str:
    return f"({EPOCH_SQL} + INTERVAL '0.000001' SECOND * ({micros}))"


def _get_path(value: str, *names: str) -> str:
    path = "$" + "".join(f'["{name}"]' for name in names)
    return f"variant_get({value}, {sql_literal(path)})" if names else value


def _cast_to_string(value: str) -> str:
    return f"try_cast({value} AS string)"


def _coalesce_strings(values: Iterable[str]) -> str:
    return f"replace(coalesce({', '.join(map(_cast_to_string, values))}), '{NUMBER_MARKER}')"


def _integer_text_or_null(text: str) -> str:
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', {text}, NULL)"


def _cast_to_array(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def _is_variant_type(value: str, type_name: str) -> str:
    return f"schema_of_variant({value}) = '{type_name}'"


def _is_object(value: str) -> str:
    return f"try_cast({value} AS struct<>) IS NOT NULL"


def _named_struct(fields: dict[str, str]) -> str:
    return f"named_struct({', '.join(f'{sql_literal(k)}, {v}' for k, v in fields.items())})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
