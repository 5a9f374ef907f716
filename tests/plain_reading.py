"""Pure-Python reference implementation of document and file parsing, used to verify the jobs."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)


def parse_json(text: str):
    """Parse JSON with floats as decimals, returning None if the text is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return None


def unwrap(value, *wrapper_keys):
    if isinstance(value, dict):
        return next((value[name] for name in wrapper_keys if name in value), None)
    return value


def key(document) -> str | None:
    if not isinstance(document, dict):
        return None
    value = unwrap(document.get("_id"), "$oid", "$numberLong", "$numberInt")
    return str(value) if type(value) in (str, int) and value != "" else None


def amount(value) -> Decimal | None:
    text = str(
        unwrap(value, "$numberDecimal", "$numberDouble", "$numberLong", "$numberInt")
    )
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    if Decimal(text).copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def integer(value) -> int | None:
    if isinstance(value, dict):
        text = str(unwrap(value, "$numberInt", "$numberLong"))
        value = int(text) if re.fullmatch(r"-?\d+", text, re.ASCII) else None
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def date(value) -> datetime | None:
    if not isinstance(value, dict):
        return None
    text = str(unwrap(value.get("$date"), "$numberLong"))
    try:
        if re.fullmatch(r"-?\d+", text, re.ASCII):
            return datetime(1970, 1, 1) + timedelta(milliseconds=int(text))
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None) if timestamp.tzinfo else None
        )
    except (ValueError, OverflowError):
        return None


def cast_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: cast_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return (
            [cast_value(item, data_type.elementType) for item in value]
            if type(value) is list
            else None
        )
    if isinstance(data_type, BooleanType):
        return value if type(value) is bool else None
    if isinstance(data_type, StringType):
        return (
            str(value)
            if type(value) in (str, Decimal)
            else json.dumps(value, separators=",:")
        )
    return {IntegerType: integer, DecimalType: amount, TimestampNTZType: date}[
        type(data_type)
    ](value)


def row(document: dict, schema: StructType) -> dict:
    return {**cast_value(document, schema), "_id": key(document)}


def get_value_at_path(value, *path):
    for name in path:
        value = None if value is None else value[name]
    return value


def length(values) -> int | None:
    return len(values) if isinstance(values, list) else None


def parse_keyed_documents(lines: list[dict]) -> list[tuple[int, dict]]:
    """Return (doc_no, document) for each line with a valid key, sorted by doc_no."""
    parsed = sorted((line["doc_no"], parse_json(line["doc"])) for line in lines)
    return [(doc_no, document) for doc_no, document in parsed if key(document)]


def array_file(body: str) -> list[dict] | None:
    value = parse_json(body)
    return (
        value
        if type(value) is list and all(type(item) is dict for item in value)
        else None
    )


def parse_exported_records(files: list[dict], dataset: str) -> list[dict]:
    """Return records with a valid key from a dataset's parseable files, in delivery order."""
    parse_file = csv_file if dataset == "elemental" else array_file
    sorted_files = sorted(
        (f for f in files if f["dataset"] == dataset), key=lambda f: f["file_id"]
    )
    return [
        record
        for file in sorted_files
        for record in parse_file(file["body"]) or []
        if key(record)
    ]


def csv_file(body: str) -> list[dict]:
    header, _, data = body.partition("\n")
    if header != "_id,listing_url,name,property_type,room_type,bed_type":
        return []
    records, in_quotes, prev_char = [[""]], False, ""
    for char in data:
        if char == '"':
            records[-1][-1] += char if prev_char == '"' and not in_quotes else ""
            in_quotes = not in_quotes
        elif in_quotes or char not in ",\n":
            records[-1][-1] += char
        elif char == ",":
            records[-1].append("")
        else:
            records.append([""])
        prev_char = char
    valid_records = [fields for fields in records if len(fields) == 6 and fields[0]]
    return [
        dict(zip(header.split(","), (text or None for text in fields)))
        for fields in valid_records
    ]
