"""Generators for a full set of small synthetic input tables covering the edge cases their schemas allow."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from larder.functions.vectors import DIMENSIONS
from larder.schemas import DUMP_COLUMN_MAPPING, NUMERIC_COLUMNS
from tests.builders import DUMP_HEADER, INVALID_EMBEDDINGS, write_input

_TIMES = [
    None,
    "",
    "now",
    "0001-01-01",
    "1969-12-31T23:59:59.9995Z",
    "2019-06-01",
    "2021-03-14T02:30:00",
    "1615689000",
    "2021-3-14 2:30:0",
    "2021-03-14T02:45",
    "2023-12-31T23:59:59.9996",
    "2025-01-31T23:30:00-02:00",
    "2025-12-01",
    "2025-12-01T05:00Z",
    "2025-12-02",
    "2026-02-28T00:00:00",
    "2026-02-27T23:59:59.999",
    "2026-02-30",
    "1e30",
]
_BAD_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "-Infinity",
    "inf",
    "1,5",
    "-0",
    "+3",
    "\u20034",
    "1e2",
    "4.0",
    "-1",
    "101",
]
_TEXTS = {
    "product_name": [
        None,
        " ",
        "Oat bar",
        "OAT BAR",
        "Oat  bar",
        "Écrasé",
        'The "best", ever',
        "NULL",
        "a\nb",
        "c\\",
    ],
    "generic_name": [None, "", "", "Bar"],
    "brands": [
        None,
        "",
        "Acme",
        "acme",
        "Acme, Borel",
        ",",
        "Borel,Cady,",
        "Cady , Dunn",
        "Unknown",
        "𝒵ed",
        "ｚed",
    ],
    "brands_en": [None, "", " ", "Acme", "Unknown,Eve"],
    "main_category_en": [
        None,
        "Bars",
        "Bars",
        "Bars",
        " Bars\t",
        "bars",
        "\u00a0",
        "𝒵est",
        "ｚest",
    ],
    "categories_en": [
        None,
        "",
        "Food,Snacks,Bars",
        "Bars,Snacks",
        "Bars, ,Oat bars,Oat bars",
        "All,Food",
        ",Teas",
    ],
    "countries_en": [
        None,
        "",
        "Norland",
        "Norland, Sudia",
        ",Sudia",
        "Sudia,Sudia",
        " , ",
        "Unknown,Norland",
    ],
    "ingredients_text": [
        None,
        " ",
        "Oats, SUGAR (20%); oats.",
        "sugar,\u2003salt\u00a0",
        "5%",
        "tea, " * 4000 + "ice",
    ],
    "nutriscore_grade": [None, "", "a", " B ", "c", "d", "e", "E", "not-applicable"],
    "no_nutrition_data": [None, "", " YES ", "0", "on"],
}
_CODES = ["0000000000000"] * 60 + [
    None,
    " ",
    "ab",
    "00",
    "96385074",
    "000096385074",
    "96385075",
    " 7 ",
] * 2


def _generate_record(rng: random.Random, num_codes: int) -> dict:
    def generate_number(name: str, data_type: str) -> str | None:
        if rng.random() < 0.12:
            return rng.choice(_BAD_NUMBERS)
        if name == "unique_scans_n":
            return rng.choice(["0", "5", "5", "9223372036854775807"])
        return (
            str(rng.randint(1, 4))
            if data_type != "double"
            else str(rng.choice([1, 2, 2.5, 3, 3, 4] * 4 + [90]))
        )

    code = rng.choice(
        _CODES + [str(rng.randrange(num_codes)).zfill(rng.choice([1, 1, 5]))] * 110
    )
    return (
        {"product_code": code, "last_modified_datetime": rng.choice(_TIMES)}
        | {name: rng.choice(values) for name, values in _TEXTS.items()}
        | {
            name: generate_number(name, data_type)
            for name, data_type in NUMERIC_COLUMNS.items()
        }
    )


def _generate_products(
    rng: random.Random, num_records: int, num_codes: int
) -> list[dict]:
    paths = ["", "a.csv", "_b/é *%=.csv", "long/" * 70]
    sparse_ids = ((n - 50) * 10**15 for n in range(num_records))
    return [
        _generate_record(rng, num_codes)
        | {"record_id": record_id, "source_path": rng.choice(paths)}
        for record_id in sparse_ids
    ]


def _generate_dump_records(rng: random.Random) -> list[dict]:
    def generate_line(header: list[str]) -> bytes:
        record = {
            DUMP_COLUMN_MAPPING[name]: value or ""
            for name, value in _generate_record(rng, 60).items()
        }
        raw_fields = (record.get(name, "x") for name in header)
        fields = [
            (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set("\t\n") or rng.random() < 0.1
                else text
            )
            for text in raw_fields
        ]
        return "\t".join(
            [*fields, "surplus"][: rng.choice([0, 5, *[len(fields)] * 9, 99])]
        ).encode()

    shuffled_header = rng.sample(DUMP_HEADER, len(DUMP_HEADER)) + ["extra", "brands"]
    files = {
        "b.csv.gz": [
            "\t".join(DUMP_HEADER).encode(),
            *(generate_line(DUMP_HEADER) for _ in range(60)),
            b"9\t\xff\xe2\x82\t\tx\r",
            b"",
        ],
        "B b/é.csv.gz": [
            "\t".join(shuffled_header).encode(),
            *(generate_line(shuffled_header) for _ in range(60)),
        ],
        "header_only.csv.gz": ["\t".join(f'"{name}"' for name in DUMP_HEADER).encode()],
        "lacking.csv.gz": [b"Code\turl ", b"1\t2"],
        "blank_header.csv.gz": [b"", b"1\t2"],
        "empty.csv.gz": [b""],
    }
    return [
        {"dump_file": name, "record_no": (n - 20) * 30_011, "record_bytes": content}
        for name, lines in files.items()
        for n, content in enumerate(lines)
    ]


def _generate_file_tables(rng: random.Random) -> dict[str, list[dict]]:
    now = datetime(2026, 3, 1)
    file_names = [
        "source/a.csv.gz",
        "source/.csv.gz",
        "processing/é b.csv",
        "processing/deep/_c.csv",
        "line\nfeed",
        "A",
    ]
    paths = [
        f"d{n}/{mode}/{name}"
        for n in range(14)
        for mode in ("sample", "full", "Full")
        for name in file_names
    ]
    files = {
        f"data/{path}": b"x" * rng.randrange(3) for path in paths if rng.random() < 0.6
    }
    files |= {"data//full/a": b"", "": b""}
    object_keys = [f"raw/{path}" for path in paths if rng.random() < 0.6]
    object_keys += ["raw/d1/full/", "raw/gone/full/a", "other/d1/full/a"]

    def generate_manifest(dataset: str) -> str:
        checksums = [
            None,
            hashlib.sha256(b"x").hexdigest().upper(),
            hashlib.sha256(b"").hexdigest(),
        ]
        candidate_paths = [None, "", "data/d0/full/A"]
        candidate_paths += [
            f"data/{dataset}/{rng.choice(['full', 'sample'])}/{name}"
            for name in file_names
        ]
        entries = [
            {
                "local_path": path,
                "size_bytes": rng.choice([None, 0, 1]),
                "sha256": rng.choice(checksums),
            }
            for path in rng.choices(candidate_paths, k=12)
        ]
        return json.dumps(
            {"dataset": dataset, "mode": "full", "files": [*entries, None]}, indent=1
        )

    manifest_texts = [generate_manifest(f"d{n}") for n in range(5)] + [
        generate_manifest("d1"),
        generate_manifest("d6")[:-9],
        generate_manifest("d7") + "}",
    ]
    manifest_texts += [
        f"[{generate_manifest('d8')}]",
        generate_manifest("d9").replace('"', "'"),
        "null",
        "",
        '{"files": []}',
    ]
    return {
        "local_files": [
            {"local_path": path, "modified_at": now, "file_bytes": files[path]}
            for path in files
        ],
        "store_objects": [
            {
                "object_key": key,
                "modified_at": now,
                "size_bytes": rng.choice([0, 1, 1 << 40]),
            }
            for key in object_keys
        ],
        "manifests": [
            {"manifest_path": f"manifests/d{n}_files.json", "manifest_json": text}
            for n, text in enumerate(manifest_texts)
        ],
    }


def _generate_assistant_tables(rng: random.Random) -> dict[str, list[dict]]:
    np_rng = np.random.default_rng(rng.randrange(1000))
    centroids = np_rng.normal(size=(2, DIMENSIONS))
    vectors = (
        rng.choice(centroids) + np_rng.normal(size=DIMENSIONS) * 0.64 for _ in range(40)
    )
    embeddings = [
        (vector * rng.choice([1e-30, 1, 1e30, -1])).tolist() for vector in vectors
    ]
    embeddings += INVALID_EMBEDDINGS
    kinds = (
        ["table"] * 18 + ["column"] * 220 + ["sql_pair", "instruction"] * 45 + ["Table"]
    )
    entries = [
        {
            "entry_id": 500 - n,
            "entry_kind": kind,
            "table_name": rng.choice([None, *"abcdef"]),
            "embedding": rng.choice(embeddings),
        }
        for n, kind in enumerate(kinds)
    ]
    questions = [
        {
            "question_id": n,
            "asked_at": datetime(2026, 3, 8, 2, 30) - timedelta(days=rng.randrange(5)),
            "question_text": rng.choice(
                [
                    None,
                    "",
                    "Sugar per brand for bars",
                    "salt by country",
                    "it's 5% for 'x'",
                ]
            ),
            "intent_label": rng.choice([None, "sql", "", "misleading"]),
            "embedding": embedding,
        }
        for n, embedding in enumerate(embeddings + embeddings[:5])
    ]
    questions += questions[35:45] + questions[:1] * 20
    return {
        "assistant_entries": entries,
        "assistant_questions": questions,
        "warehouse_entries": entries[::9],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables to `output_dir` and return its path."""
    rng = random.Random(seed)
    updates = [
        record | {"landed_at": datetime(2026, 3, 1)}
        for record in _generate_products(rng, 200, 260)
    ]
    updates[0] |= {
        "product_code": "new",
        "product_name": "Jam",
        "main_category_en": "Apricot jams",
    }
    tables = {
        "raw_products": _generate_products(rng, 600, 200),
        "product_updates": updates + updates[:20] + updates[:1] * 30,
        "dump_records": _generate_dump_records(rng),
    }
    for name, rows in (
        tables | _generate_file_tables(rng) | _generate_assistant_tables(rng)
    ).items():
        rng.shuffle(rows)
        write_input(output_dir, name, rows[::2], "part-0")
        write_input(output_dir, name, rows[1::2], "part-1")
    return str(output_dir)
