"""Extract records from JSON documents, using variants to distinguish missing keys from nulls."""

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OBJECT = "map<string,variant>"

# Maps each field name to its JSON path, such as `$.source.name`, and its default for a missing key.
Fields = Mapping[str, tuple[str, str | None]]


def json_text(value: Column, path: str, default: str | None = None) -> Column:
    """Extract the string at `path`; return `default` for a missing key and null for a JSON null."""
    text = F.try_variant_get(value, path, "string")
    if default is None:
        return text
    return F.coalesce(
        text, F.when(F.try_variant_get(value, path, "variant").isNull(), default)
    )


def json_entries(value: Column) -> Column:
    """Return the elements of a JSON array or the values of a JSON object; otherwise null."""
    return F.coalesce(
        value.try_cast("array<variant>"), F.map_values(value.try_cast(JSON_OBJECT))
    )


def is_json_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return value.try_cast(JSON_OBJECT).isNotNull()


def explode_json_records(
    documents: DataFrame,
    json_col: str,
    key: str,
    fields: Fields,
    any_shape: bool = False,
) -> DataFrame:
    """Explode the objects in the array at `key`, replacing `json_col` with `position` and `fields`.

    With `any_shape`, an object's values are treated as an array, and the document root is used
    when `key` is missing. Invalid JSON yields no records. Spark's parser also rejects valid
    documents that have duplicate keys or are very large, so anything it rejects falls back to
    Python's parser. For duplicate keys, the last value is used.
    """
    document = F.col("_document")
    if any_shape:
        container = F.coalesce(
            F.try_variant_get(document, f"$.{key}", "variant"), document
        )
        entries = json_entries(container)
    else:
        entries = F.try_variant_get(document, f"$.{key}", "array<variant>")

    def extract_record(entry: Column) -> Column:
        values = (
            json_text(entry, *field).alias(name) for name, field in fields.items()
        )
        return F.when(is_json_object(entry), F.struct(*values))

    @F.arrow_udf(f"array<struct<{', '.join(f'{name} string' for name in fields)}>>")
    def parse_fallback(texts: pa.Array) -> pa.Array:
        parsed = [
            _parse_records(text, key, fields, any_shape) for text in texts.to_pylist()
        ]
        return pa.array(
            parsed, pa.list_(pa.struct([(name, pa.string()) for name in fields]))
        )

    unparsed_json = F.when(document.isNull(), F.col(json_col))
    records = F.coalesce(
        F.transform(entries, extract_record), parse_fallback(unparsed_json)
    )
    other_cols = [name for name in documents.columns if name != json_col]
    return (
        documents.withColumn("_document", F.try_parse_json(json_col))
        .select(*other_cols, F.posexplode(records).alias("position", "_record"))
        .filter(F.isnotnull("_record"))
        .select(*other_cols, "position", "_record.*")
    )


def _parse_records(
    text: str | None, key: str, fields: Fields, any_shape: bool
) -> list[tuple | None]:
    try:
        # Keep numbers as their source text. `int` rejects NaN and Infinity, which are invalid JSON.
        document = text and json.loads(
            text, parse_int=str, parse_float=str, parse_constant=int
        )
    except (ValueError, RecursionError):
        return []
    has_key = isinstance(document, dict) and key in document
    entries = document[key] if has_key else document if any_shape else None
    if any_shape and isinstance(entries, dict):
        entries = list(entries.values())
    return [
        (
            tuple(_get_text_at_path(entry, *field) for field in fields.values())
            if type(entry) is dict
            else None
        )
        for entry in (entries if isinstance(entries, list) else ())
    ]


def _get_text_at_path(
    value: object, path: str, default: str | None
) -> str | bytes | None:
    for key in path.split(".")[1:]:
        if not isinstance(value, dict) or key not in value:
            return default
        value = value[key]
    if value is None:
        return None
    return (value if isinstance(value, str) else json.dumps(value)).encode(
        errors="replace"
    )
