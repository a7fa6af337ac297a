"""Strict JSON document parsing that preserves the source text of each record.

Spark's JSON functions stop after the first value, reformat numbers in nested values, and may reject
duplicate keys depending on a session setting. Documents are therefore validated and split by
Python's JSON scanner on Arrow batches. Spark only decodes single records, with an explicit schema.

Unquoted ``NaN`` and ``Infinity`` are accepted as numbers because common JSON writers emit them. For
duplicate keys, the last value is used.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.batches import row_udf
from yearbook.runtime import register_module_by_value

register_module_by_value(__name__)

# Spark's parser would otherwise treat valid records that exceed its default limits as malformed.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# `value` is a variant because reading an unquoted NaN as a string would add quotes.
_CORE_FIELDS_SCHEMA = """country struct<id: string, value: string>, indicator struct<id: string>,
                  date string, value variant"""

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_ARRAY_DELIMITER = re.compile(r"[ \t\r\n]*([\[\],]?)[ \t\r\n]*")
# JSON strings cannot contain unescaped line breaks, so every match is insignificant whitespace.
_LINE_BREAK = re.compile(r"[\r\n][ \t\r\n]*")

_BATCH_CHARS = 1 << 20


def explode_json_arrays(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of JSON arrays of objects into ``record_count`` and ``record``.

    Each input row produces one row with a null record, then one row per object with its source
    text on a single line. Text that is not exactly one such array gets a null count and no objects.
    """
    schema = df.drop(column).schema.add("record_count", "long").add("record", "string")
    documents = df.withColumn(column, F.col(column).cast("binary"))
    return documents.mapInArrow(partial(_explode_batches, column), schema)


def object_count(document: Column) -> Column:
    """Return the array length, or null if the text is not exactly one JSON array of objects."""
    return _apply_parser(
        lambda text: sum(1 for _ in _iter_json_objects(text)), "bigint", document
    )


def field_counts(document: Column) -> Column:
    """Count an array's objects by field path and JSON type, including fields nested one level."""
    schema = (
        "array<struct<field_path: string, json_type: string, record_count: bigint>>"
    )
    return _apply_parser(_field_counts, schema, document)


def page_summary(body: Column) -> Column:
    """Summarise a response page as a struct, or return null if the body is not valid JSON.

    ``records`` is the record count if the body is an object paired with null or a list of objects.
    ``pages`` and ``total`` come from the leading metadata object, if they are 64-bit integers.
    """
    return _apply_parser(
        _page_summary, "struct<records: bigint, pages: bigint, total: bigint>", body
    )


def page_records(body: Column) -> Column:
    """Extract each record as single-line source text from a page validated by ``page_summary``."""
    return _apply_parser(_page_records, "array<string>", body)


def parse_core_fields(record: Column) -> Column:
    """Parse the record fields needed for cleaning. Fields of an unexpected type become null."""
    return F.from_json(record, _CORE_FIELDS_SCHEMA, UNLIMITED_JSON_OPTIONS)


def may_have_undeclared_keys(
    record: Column, declared: Mapping[str, Collection[str]]
) -> Column:
    """Return false if a regex check, without parsing, shows the record has only ``declared`` keys."""
    scalar_pattern = r'"(?:[^"\\]++|\\.)*+"|[^"{\[,}]++'

    def build_object_pattern(fields: Mapping[str, Collection[str]]) -> str:
        members = (
            rf'"{re.escape(key)}"\s*+:\s*+(?:{scalar_pattern}|{build_object_pattern(dict.fromkeys(nested, ()))})'
            for key, nested in fields.items()
        )
        return rf"\{{(?:\s*+(?:{'|'.join(members) or '(?!)'})\s*+,?)*+\s*+\}}"

    return ~record.rlike(rf"\A\s*+(?:{build_object_pattern(declared)})?\s*+\z")


def undeclared_values(
    record: Column, declared: Mapping[str, Collection[str]]
) -> Column:
    """Extract the strings, numbers and booleans at or under undeclared keys, with their paths.

    ``declared`` maps each known key to its known nested keys, if any. Raises an error if a record
    is not a JSON object.
    """
    schema = """array<struct<field_path: string, text_value: string, number_value: double,
                             boolean_value: boolean>>"""
    return row_udf(partial(_undeclared_values, declared), schema)(record.cast("binary"))


def _apply_parser(
    parser: Callable[[str], Any], return_type: str, document: Column
) -> Column:
    def try_parse(data: bytes | None) -> Any:
        try:
            return parser((data or b"").decode(errors="replace"))
        except ValueError:
            return None

    return row_udf(try_parse, return_type)(document.cast("binary"))


def _iter_json_objects(text: str) -> Iterator[tuple[dict, slice]]:
    """Yield each object in a JSON array with its source span, holding one in memory at a time."""
    decode = json.JSONDecoder(parse_int=float).raw_decode
    delimiter = _ARRAY_DELIMITER.match(text)
    if delimiter[1] != "[":
        raise ValueError("not an array")
    has_next = not text.startswith("]", delimiter.end())
    if not has_next:
        delimiter = _ARRAY_DELIMITER.match(text, delimiter.end())
    while has_next:
        item, end = decode(text, delimiter.end())
        if not isinstance(item, dict):
            raise ValueError("not an object")
        yield item, slice(delimiter.end(), end)
        delimiter = _ARRAY_DELIMITER.match(text, end)
        has_next = delimiter[1] == ","
    if delimiter[1] != "]" or delimiter.end() < len(text):
        raise ValueError("the array does not end where the text does")


def _explode_batches(
    column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns(column)
        buffer = []
        buffered_chars = 0
        for row_index, document in enumerate(batch[column]):
            for count, record in _split_json_array(
                (document.as_py() or b"").decode(errors="replace")
            ):
                buffer.append((row_index, count, record))
                buffered_chars += len(record or "")
                if buffered_chars >= _BATCH_CHARS:
                    yield _build_exploded_batch(passthrough, buffer)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield _build_exploded_batch(passthrough, buffer)


def _split_json_array(text: str) -> Iterator[tuple[int | None, str | None]]:
    try:
        spans = [span for _, span in _iter_json_objects(text)]
    except ValueError:
        yield None, None
        return
    yield len(spans), None
    for span in spans:
        yield len(spans), _LINE_BREAK.sub("", text[span])


def _build_exploded_batch(
    batch: pa.RecordBatch, entries: list[tuple]
) -> pa.RecordBatch:
    row_indices, counts, records = zip(*entries, strict=True)
    with_counts = batch.take(list(row_indices)).append_column(
        "record_count", pa.array(counts, pa.int64())
    )
    return with_counts.append_column("record", pa.array(records, pa.string()))


def _field_counts(text: str) -> list[tuple[str, str, int]]:
    counts = Counter()
    for record, _ in _iter_json_objects(text):
        fields = {(key, type(value)) for key, value in record.items()}
        for key, value in record.items():
            if isinstance(value, dict):
                fields.update(
                    (f"{key}.{name}", type(nested)) for name, nested in value.items()
                )
        counts.update(fields)
    return [
        (_sanitize_surrogates(path), _JSON_TYPES[py_type], count)
        for (path, py_type), count in counts.items()
    ]


def _page_summary(text: str) -> tuple[int | None, ...]:
    match json.loads(text, parse_int=_long_or_double):
        case [dict(metadata), None]:
            count = 0
        case [dict(metadata), list(records)] if all(
            isinstance(item, dict) for item in records
        ):
            count = len(records)
        case [dict(metadata), *_]:
            count = None
        case _:
            metadata, count = {}, None
    reported_counts = metadata.get("pages"), metadata.get("total")
    return count, *(
        number if type(number) is int else None for number in reported_counts
    )


def _long_or_double(digits: str) -> int | float:
    return (
        int(digits) if len(digits) <= 20 and abs(int(digits)) < 2**63 else float(digits)
    )


def _page_records(text: str) -> list[str]:
    _, metadata_end = json.JSONDecoder(parse_int=float).raw_decode(
        text, _ARRAY_DELIMITER.match(text).end()
    )
    records_json = text[
        _ARRAY_DELIMITER.match(text, metadata_end).end() : text.rindex("]")
    ]
    objects = (
        () if records_json.startswith("null") else _iter_json_objects(records_json)
    )
    return [_LINE_BREAK.sub("", records_json[span]) for _, span in objects]


def _undeclared_values(
    declared: Mapping[str, Collection[str]], line: bytes
) -> list[tuple]:
    leaf_values = []
    for key, value in json.loads(
        line.decode(errors="replace"), parse_int=float
    ).items():
        if key not in declared:
            leaf_values += _iter_leaf_values(key, value)
        elif declared[key] and isinstance(value, dict):
            for name in value.keys() - declared[key]:
                leaf_values += _iter_leaf_values(f"{key}.{name}", value[name])
    return leaf_values


def _iter_leaf_values(path: str, value: Any) -> Iterator[tuple]:
    match value:
        case dict():
            for key, nested in value.items():
                yield from _iter_leaf_values(f"{path}.{key}", nested)
        case list():
            for index, nested in enumerate(value):
                yield from _iter_leaf_values(f"{path}[{index}]", nested)
        case str():
            yield _sanitize_surrogates(path), _sanitize_surrogates(value), None, None
        case float():
            yield _sanitize_surrogates(path), None, value, None
        case bool():
            yield _sanitize_surrogates(path), None, None, value


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()
