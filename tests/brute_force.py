"""Pure Python reference implementation of delivery parsing and load rules, to verify Spark jobs."""

from __future__ import annotations

import ast
import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq

from riskloom.functions.cells import MISSING_TOKENS
from riskloom.schemas import DATASETS, DATE, INT, PROFILES, TEXT, TIME, Dataset, Field

StoredTables = dict[Dataset, dict[str, dict]]


class ConversionError(Exception):
    """Raised when a cell cannot be converted; the argument names the violated rule."""


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def split(line: str) -> list[str] | None:
    cells, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            cells[-1] += "" if char == '"' else char
        elif char == ",":
            cells, state = [*cells, ""], "start"
        elif char == '"' and state != "bare":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            cells[-1], state = cells[-1] + char, "bare"
    return None if state == "quoted" else cells


def split_records(text: str) -> list[str]:
    """Split CSV text into records: the fewest lines with valid quoting, or else a single line."""
    lines, records = text.split("\n"), []
    while lines:
        n_lines = 1
        while (
            n_lines < len(lines) and split("\n".join(lines[:n_lines]) + '"') is not None
        ):
            n_lines += 1
        if split("\n".join(lines[:n_lines]).removesuffix("\r")) is None:
            n_lines = 1
        records.append("\n".join(lines[:n_lines]).removesuffix("\r"))
        del lines[:n_lines]
    return [record for record in records if record]


def features(text: str) -> object:
    """Parse a features string into its JSON value."""
    if not text.startswith("{"):
        return text
    for parser in (json.loads, ast.literal_eval):
        try:
            value = json.loads(json.dumps(parser(text), allow_nan=False))
        except (ValueError, SyntaxError, TypeError):
            continue
        if isinstance(value, dict):
            return value
    raise ConversionError("unreadable_features")


def _parse_number(text: str, field: Field) -> Decimal | int:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        raise ConversionError("not_a_number")
    scale = 0 if field.data_type == INT else field.data_type.scale
    if Decimal(text).copy_abs() > 10**30:
        raise ConversionError("out_of_range")
    value = Decimal(text).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=60)
    )
    if field.data_type == INT and -(2**31) <= value < 2**31:
        return int(value)
    if field.data_type != INT and abs(value) < 10 ** (
        field.data_type.precision - scale
    ):
        return value
    raise ConversionError("out_of_range")


def _parse_timestamp(text: str) -> datetime:
    iso = re.sub(r"\A(\d\d)/(\d\d)/(\d{4})", r"\3-\1-\2", text)
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?)?", iso, re.ASCII
        ):
            return datetime.fromisoformat(iso)
    except ValueError:
        pass
    raise ConversionError("not_a_date")


def convert_cell(cell: str, field: Field) -> object:
    if field.is_json:
        return features(cell)
    if field.data_type == TEXT:
        if field.max_length and len(cell) > field.max_length:
            raise ConversionError("too_long")
        return cell
    if field.data_type in (DATE, TIME):
        timestamp = _parse_timestamp(cell.strip(" "))
        return timestamp.date() if field.data_type == DATE else timestamp
    return _parse_number(cell.strip(" "), field)


@dataclass
class Record:
    record_id: int
    row: dict
    violations: list[tuple]
    verdict: str = ""


def parse_record(raw: dict, dataset: Dataset) -> Record:
    record = Record(raw["record_id"], dict.fromkeys(dataset.columns), [])
    header = split(raw["header_line"])
    cells = split(raw["csv_line"])
    if not (header and cells and len(header) == len(cells) == len(set(header))):
        record.violations.append(("", "malformed", None))
        return record
    fields = {field.name: field for field in dataset.fields}
    for name, text in zip(header, cells):
        cell = None if text in MISSING_TOKENS else text
        try:
            if name not in fields:
                raise ConversionError("undeclared_column")
            record.row[name] = (
                None if cell is None else convert_cell(cell, fields[name])
            )
        except ConversionError as error:
            record.violations.append((name, str(error), cell))
    return record


def read_delivery(folder: str) -> dict[Dataset, list[Record]]:
    raw_records = sorted(
        table(folder, "landing_records"), key=lambda raw: raw["record_id"]
    )
    return {
        dataset: [
            parse_record(raw, dataset)
            for raw in raw_records
            if raw["dataset"] == dataset.name
        ]
        for dataset in DATASETS
    }


def _is_orphan(row: dict, dataset: Dataset, stored: StoredTables) -> bool:
    return dataset != PROFILES and row["customer_id"] not in {None, *stored[PROFILES]}


def load_delivery(folder: str, stored: StoredTables) -> dict[Dataset, list[Record]]:
    """Load the delivery into ``stored`` one record at a time, assigning each a load status."""
    records = read_delivery(folder)
    for dataset in DATASETS:
        existing_keys = set(stored[dataset])
        seen_keys = set()
        for record in records[dataset]:
            key = record.row[dataset.key]
            checks = {
                "nonconforming": record.violations,
                "null_key": key is None,
                "already_stored": key in existing_keys,
                "duplicate": key in seen_keys,
                "orphan": _is_orphan(record.row, dataset, stored),
                "loaded": True,
            }
            record.verdict = next(
                status for status, applies in checks.items() if applies
            )
            if not record.violations:
                seen_keys.add(key)
            if record.verdict == "loaded":
                stored[dataset][key] = record.row
    return records


def conform_row(row: dict, dataset: Dataset) -> dict | None:
    """Convert a history row to the dataset's schema, or return None if it fails validation."""
    text_fields = [
        f for f in dataset.fields if f.data_type == TEXT and row[f.name] is not None
    ]
    try:
        converted = {
            field.name: convert_cell(row[field.name], field) for field in text_fields
        }
    except ConversionError:
        return None
    return {name: converted.get(name, row[name]) for name in dataset.columns}


def distinct(rows: list[dict]) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())


def load_history(folder: str) -> StoredTables:
    stored: StoredTables = defaultdict(dict)
    for dataset in DATASETS:
        rows = distinct(table(folder, dataset.name))
        key_counts = Counter(row[dataset.key] for row in rows)
        for row in rows:
            key = row[dataset.key]
            conformed_row = conform_row(row, dataset)
            has_unique_key = key is not None and key_counts[key] == 1
            if (
                has_unique_key
                and conformed_row
                and not _is_orphan(row, dataset, stored)
            ):
                stored[dataset][key] = conformed_row
    return stored
