"""Generate small source tables with ties, boundary values, nulls, duplicates and malformed text.

All values are synthetic, including the deliberately corrupted CSV and feature text.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DecimalType, NumericType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.schemas import (
    DATASETS,
    DATE,
    INT,
    PROFILES,
    TIME,
    TRANSACTIONS,
    Dataset,
    Field,
)
from riskloom.sources.tables import SOURCE_FIELDS

HOT_CUSTOMER = "C0"
CUSTOMERS = [f"C{n}" for n in range(45)] + ["C1 ", "c1", "", "é", "é"]
# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
LABELS = [
    "a",
    "a",
    "a",
    "a",
    "b",
    "b",
    "A",
    "a ",
    "",
    "NA",
    'x "q", y\r\nz\\',
    "～",
    "😀",
]
FEATURE_TEXTS = [
    "{'age': 41, 'owner': True, 'use': 0.25, 'channel': 'web', 'gap': None}",
    "{'age': -3, 'owner': False, 'note': 'None, True'}",
    '{"age": 40, "owner": true, "gap": null, "use": "0.5"}',
    """{'note': "None's: True", 'age': 1, 'age': 2.5}""",
    '{"age": 1, "age": null}',
    "{'pair': (1, 2), 'inner': {'x': [None]}, 1: 1e3, '1': 7, None: 0, 'Age': 5}",
    "{'big': 12345678901234567890123456789012345678901234, 'é😀': 1, '': 2}",
    "{'age': 0x10,}",
    "{}",
    "{'use': nan}",
    '{"use": NaN}',
    "{'use': 1e999}",
    "{'age': len('x')}",
    "{'age': 007}",
    "{1, 2}",
    "{'age': 1}, 2",
    "{'age': b'x'}",
    "{'age': 4",
    "{'owner': true}",
    " {'age': 1}",
    "[1, 2]",
    'plain "text"\n',
    "",
]
PROBABILITIES = "0 0.009 0.01 0.1 0.29 0.57 0.999 1 1.001 -1".split()
SCORES = "-2000 -0.01 0 5 5 5 999.99 1000 1000.01 99999999.99".split()
CHOICES = {
    "model_features": FEATURE_TEXTS[:3] * 8 + FEATURE_TEXTS,
    "model_version": ["v1", "v1", "v2", "V1", "v" * 51],
    "prediction_type": ["fraud", "fraud", "credit", "Fraud"],
    "business_decision": ["approve", "approve", "review", "decline", "approve "],
    "actual_outcome": ["good", "good", "bad", "pending", "Good"],
    "fraud_probability": list(map(Decimal, PROBABILITIES)),
    "risk_score": list(map(Decimal, SCORES)),
    "credit_score": [300, 599, 600, 601, 850],
    "default_flag": [0, 0, 1],
    "fraud_flag": [0, 0, 0, 0, 1],
    "city": ["Corvith", "Corvith ", "CORVITH", "Daskundel", "", "😀" * 100, "x" * 101],
    "application_status": ["approved", "s" * 20, "s" * 20 + " "],
}
# Timestamps near midnight, cutoff dates, year boundaries and a daylight saving time gap.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 10, 2),
    datetime(2024, 1, 1),
    datetime(2024, 2, 20),
    datetime(2024, 2, 29, 23),
    datetime(2024, 4, 1),
    datetime(2024, 5, 1),
    datetime(2024, 6, 1),
    datetime(2024, 6, 24),
    datetime(1970, 1, 1),
]
DELAYS = [
    timedelta(seconds=s)
    for s in (0, 0, 1, 2, 3600, -3600, 3600.000001, 86400, 8_000_000)
]
EDGE_CASE_NUMBERS = (
    "700.0| 2.5 |-2.5|1.005|.5|5.|+1.25e2|1E-2|-0|2147483647.4|2147483647.5|999.9995|1e30|"
    "1,5|1 5|$3|0x10|1e|.|-| |\t4|4\n|٤|1_0|1d|Infinity|True"
).split("|")
EDGE_CASE_DATES = (
    "2024-02-29|2023-02-29|02/30/2024|31/07/2024|03/10/2024 02:30:00| 2024-03-10T02:30:00.5 |"
    "2024-07-01 24:00:00|2024-07-01 10:00:60|2024-07-01 10:00|2024-7-1|0000-01-01|0001-01-01|"
    "1582-10-10|9999-12-31 23:59:59.999999|2024-07-01 10:00:00.1234567|2024-07-01T10:00:00Z|today"
).split("|")


def _value(rng: random.Random, field: Field) -> object:
    if rng.random() < 0.06:
        return None
    if field.name == "customer_id":
        return HOT_CUSTOMER if rng.random() < 0.35 else rng.choice(CUSTOMERS)
    if field.name in CHOICES:
        return rng.choice(CHOICES[field.name])
    if field.name == "device_info":
        return rng.choice(
            ["terminal"] * 20 + ["", "d" * 201, f"phone/{rng.randrange(40)}"]
        )
    if field.data_type == INT:
        return rng.randrange(-1, 9)
    if field.data_type == DATE:
        return rng.choice(TIMESTAMPS[:-1]).date() + timedelta(
            rng.choice([-1, 0, 1, 2, 90, 91])
        )
    if field.data_type == TIME:
        offset = timedelta(
            minutes=5 * rng.randrange(-14, 15), microseconds=rng.choice([0, 0, 0, 1])
        )
        return rng.choice(TIMESTAMPS) + offset
    if isinstance(field.data_type, DecimalType):
        unscaled = rng.choice(
            [0, 50000, -1250, *(int(rng.lognormvariate(8, 1.6)) for _ in range(9))]
        )
        return Decimal(min(unscaled, 999_999)).scaleb(-field.data_type.scale)
    return rng.choice(LABELS)


def _generate_row(rng: random.Random, dataset: Dataset, n_keys: int) -> dict:
    row = {field.name: _value(rng, field) for field in dataset.fields}
    if row[dataset.key] is not None:
        generated_key = f"K{rng.randrange(n_keys)}" + rng.choice(["", "", "", " "])
        row[dataset.key] = (
            rng.choice(CUSTOMERS) if dataset.key == "customer_id" else generated_key
        )
    return row


def _generate_history(rng: random.Random, dataset: Dataset, n_rows: int) -> list[dict]:
    rows = [_generate_row(rng, dataset, 3 * n_rows) for _ in range(n_rows)]
    if dataset == PROFILES:
        other_rows = [row for row in rows if row["customer_id"] != HOT_CUSTOMER]
        rows = [
            *other_rows,
            {**rows[0], "customer_id": HOT_CUSTOMER, "city": "Corvith"},
        ]
    if dataset == TRANSACTIONS:
        for row in rows:
            row["received_at"] = (
                row["transaction_date"] or TIMESTAMPS[0]
            ) + rng.choice(DELAYS)
        rows = list(
            {(row["transaction_id"], row["received_at"]): row for row in rows}.values()
        )
    rows += rng.choices(rows, k=n_rows // 8)
    return rng.sample(rows, len(rows))


def _generate_csv_cell(rng: random.Random, field: Field | None, value: object) -> str:
    text = rng.choice(["", "NA", "#N/A N/A", "null"]) if value is None else str(value)
    if isinstance(value, date) and rng.random() < 0.3:
        text = rng.choice(EDGE_CASE_DATES)
    elif field and isinstance(field.data_type, NumericType) and rng.random() < 0.1:
        text = rng.choice(EDGE_CASE_NUMBERS)
    needs_quotes = any(char in text for char in '",\r\n') or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_landing_records(rng: random.Random) -> list[dict]:
    records = []
    for dataset in DATASETS:
        names, fields = dataset.columns, {field.name: field for field in dataset.fields}
        valid_headers = [names, names[::-1], names[:-2]]
        extended_header = [*names, "received_at", "Zone", ""]
        edge_case_headers = [
            names[1:],
            extended_header,
            [*names, names[1]],
            [names[0].upper()],
        ]
        for _ in range(500 if dataset == TRANSACTIONS else 150):
            header, row = rng.choice(
                valid_headers * 8 + edge_case_headers
            ), _generate_row(rng, dataset, 150)
            line = ",".join(
                _generate_csv_cell(rng, fields.get(name), row.get(name))
                for name in header
            )
            malformed_lines = [
                line[: len(line) // 2],
                line + ",x",
                line + '"',
                'a"b' + line,
                "",
            ]
            quote = rng.choice(["", "", '"'])
            records.append(
                {
                    "dataset": rng.choice(
                        [dataset.name] * 30 + ["unknown", dataset.name.upper()]
                    ),
                    "file_name": f"{dataset.name}/{rng.randrange(3)}.csv",
                    "header_line": ",".join(f"{quote}{name}{quote}" for name in header),
                    "csv_line": rng.choice([line] * 60 + malformed_lines),
                }
            )
    header = 'whole,wide,gappy,flag,gappy_flag,mixed,blank,"a ""b"", c"'
    lines = [
        "1,9223372036854775807,1,True,true,1,,x",
        " -2 ,9223372036854775808,,FALSE,,true,NA,y",
    ]
    records += [
        {
            "dataset": "other",
            "file_name": "types.csv",
            "header_line": header,
            "csv_line": line,
        }
        for line in lines
    ]
    records.append(
        {**records[0], "header_line": 'customer_id,"city', "csv_line": "C1,x"}
    )
    rng.shuffle(records)
    records_with_ids = [
        {**record, "record_id": 7 * n - 100} for n, record in enumerate(records)
    ]
    return rng.sample(records_with_ids, len(records_with_ids))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    row_counts = dict(zip(DATASETS, (40, 40, 250, 600, 1500)))
    updates = [
        {
            **_generate_row(rng, PROFILES, 1),
            "customer_id": rng.choice(CUSTOMERS[::2]),
            "update_id": update_id,
            "changed_at": rng.choice(TIMESTAMPS),
        }
        for update_id in range(60)
    ]
    requests = [
        {
            "request_id": request_id,
            "customer_id": rng.choice([*CUSTOMERS, None, "nobody"]),
            "request_type": rng.choice(["access", "erase", "Erase", None]),
            "requested_at": TIMESTAMPS[0],
        }
        for request_id in range(60)
    ]
    return {
        **{
            dataset.name: _generate_history(rng, dataset, n_rows)
            for dataset, n_rows in row_counts.items()
        },
        "landing_records": _generate_landing_records(rng),
        "profile_updates": updates + updates[:9],
        "customer_requests": requests,
    }


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each source table as three Parquet files; tables missing from ``tables`` are empty."""
    for name, fields in SOURCE_FIELDS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            table = pa.Table.from_pylist(rows, to_arrow_schema(StructType(fields)))
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)
