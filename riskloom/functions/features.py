"""Conversion of logged model features to JSON, without executing the text as code."""

from __future__ import annotations

import ast
import json
import sys
import warnings
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import holds

# Pickle this module's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Printable ASCII except quotes, colon and backslash, so the replacements below cannot alter it.
_PLAIN_TEXT = r"""[ -~&&[^"':\\]]{0,1000}+"""
_PLAIN_NUMBER = r"-?+(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,18}+)?+"
_JSON_REPLACEMENTS = {
    "'": '"',
    ": True": ": true",
    ": False": ": false",
    ": None": ": null",
}


def _flat_object_pattern(quote: str, constants: str) -> str:
    string_pattern = f"{quote}{_PLAIN_TEXT}{quote}"
    entry_pattern = (
        f"{string_pattern}: (?:{_PLAIN_NUMBER}|{string_pattern}|{constants})"
    )
    return rf"\A\{{(?:{entry_pattern}(?:, {entry_pattern})*+)?+\}}\z"


_FLAT_OBJECT = (
    _flat_object_pattern("'", "True|False|None")
    + "|"
    + _flat_object_pattern('"', "true|false|null")
)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _reject_duplicate_keys(entries: list[tuple[str, object]]) -> None:
    if len(dict(entries)) < len(entries):
        raise KeyError("a key is repeated")


def _to_strict_json(text: str) -> str:
    """Return valid JSON unchanged to preserve precision, unless duplicate keys must be merged."""
    try:
        json.loads(
            text,
            parse_constant=_reject_constant,
            object_pairs_hook=_reject_duplicate_keys,
        )
    except KeyError:
        return json.dumps(
            json.loads(text, parse_constant=_reject_constant), allow_nan=False
        )
    return text


def object_to_json(text: str) -> str | None:
    """Convert text starting with ``{`` to JSON; None unless it is JSON or a Python dict literal."""
    with suppress(ValueError, RecursionError):
        return _to_strict_json(text)
    with suppress(
        ValueError, SyntaxError, TypeError, OverflowError, RecursionError, MemoryError
    ):
        value = ast.literal_eval(text)
        if isinstance(value, dict):
            return _to_strict_json(json.dumps(value, allow_nan=False))
    return None


def _objects_to_json(texts: pa.Array) -> pa.Array:
    """Convert a batch to JSON, preserving nulls and mapping unparseable text to an empty string."""
    with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
        converted = [
            text and (object_to_json(text) or "") for text in texts.to_pylist()
        ]
    return pa.array(converted, pa.string())


def _to_json_string(text: Column) -> Column:
    json_array = F.to_json(F.array(text))
    return F.substring(json_array, 2, F.length(json_array) - 2)


def features_json(text: Column) -> Column:
    """Convert feature text to JSON; null if it is null or cannot be parsed.

    Text that starts with a brace must be a JSON object or a Python dict literal; other text becomes
    a JSON string. Nearly all inputs are flat objects of simple values, which are converted by
    string replacement in the JVM. Only the rest fall back to Python's literal parser.
    """
    normalized = text
    for python_token, json_token in _JSON_REPLACEMENTS.items():
        normalized = F.replace(normalized, F.lit(python_token), F.lit(json_token))
    keys = F.regexp_extract_all(text, F.lit(rf"""["']({_PLAIN_TEXT})["']:"""), 1)
    is_flat = holds(
        text.rlike(_FLAT_OBJECT) & (F.size(F.array_distinct(keys)) == F.size(keys))
    )
    is_object = text.startswith("{")
    udf_result = F.arrow_udf(_objects_to_json, "string")(
        F.when(is_object & ~is_flat, text)
    )
    return (
        F.when(~is_object, _to_json_string(text))
        .when(udf_result.isNull(), normalized)
        .when(udf_result != "", udf_result)
    )
