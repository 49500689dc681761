"""Add edge-case rows to a dataset. All rows, including corrupted texts and key IDs, are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import models

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "NULL",
    "\\N",
    'a "b", c',
    "\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "#",
    "é表😀",
    "007",
]
EDGE_CASE_KEYS = [
    *(
        "a",
        "a/b",
        "a/b/",
        "a//b",
        "../up",
        "./here",
        "_hidden/.file",
        "x.gz",
        "c:d*[e]",
        "sp ace%20+~",
        "{brace}",
    ),
    *("why?", "表" * 200, "long/" + "y" * 700 + "/z", "Case", "case", "line\nbreak"),
]
# Timestamps around the start of US daylight saving time, in both UTC and local wall-clock time.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, hour, 30, 5) for hour in (2, 6, 7, 10)
] + [datetime(2024, 1, 1, 3), datetime(2024, 2, 1)]
LARGE_CONTENT = bytes(range(251)) * (models.FIVE_MIB // 251 + 1)


def write(base_dir: Path, output_dir: Path) -> None:
    rng = random.Random(1)
    rows_by_table = {
        "outbreak_daily": _generate_reports(rng),
        "source_objects": _generate_source_objects(),
        "target_objects": _generate_target_objects(),
        "transfer_requests": generate_requests(rng, 150),
        "copy_history": _copies(rng),
        "lake_files": _generate_lake_files(rng),
        "mdm_customers": _generate_customers(rng),
        "countries": [("usa", "Lower, Case", None)],
        "name_pool": [
            ("Never", "first_name", 0),
            ("Nor", "last_name", -5),
            ("Other", "nickname", 900),
        ],
        "saved_queries": _generate_saved_queries(),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(base_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )


def _generate_reports(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        date(1582, 10, 10),
        *[date(2024, 1, 25) + timedelta(days) for days in range(12)],
    ]
    counts = [None, -3, 0, 7, 2**40]
    rows = [
        (
            *(rng.choice([None, "", "odd", "Odd", "odd "]), rng.choice(dates)),
            *(
                rng.choice([*EDGE_CASE_TEXTS, "USA", "usa", "a/b=c", "%41"]),
                rng.choice(EDGE_CASE_TEXTS),
            ),
            *rng.choices(counts, k=4),
            rng.choice([None, float("nan"), float("inf"), -0.0, 1e-300, 0.1 + 0.2]),
            rng.choice([None, [], [None], rng.sample(EDGE_CASE_TEXTS, 3)]),
            rng.choice([*EDGE_CASE_TEXTS, '\0"', "n" * 70_000]),
            rng.choice(
                [
                    *EDGE_CASE_TIMESTAMPS,
                    datetime(2024, 1, 15),
                    datetime(2024, 2, 14, 23, 59, 59, 999_999),
                ]
            ),
        )
        for _ in range(300)
    ]
    return rows + rows[:40]


def _generate_source_objects() -> list[tuple]:
    objects = {
        f"odd/{key}": (len(key.encode()), key.encode()) for key in EDGE_CASE_KEYS
    }
    objects |= {
        "odd/empty": (0, b""),
        "odd/unreadable": (3, None),
        "odd/shorter": (9, b"twin"),
        "other/twin": (-1, b"twin"),
        "no-slash": (4, b"twin"),
        "odd/exact": (models.FIVE_MIB, LARGE_CONTENT[: models.FIVE_MIB]),
        "odd/large": (len(LARGE_CONTENT), LARGE_CONTENT),
        "odd/cut": (models.FIVE_MIB + 1, b"far too short"),
        "odd/huge": (60_000 << 20, None),
    }
    return [
        (path, path.split("/")[0], size, "e", None, EDGE_CASE_TIMESTAMPS[0], content)
        for path, (size, content) in objects.items()
    ]


def _generate_target_objects() -> list[tuple]:
    stale_ts = EDGE_CASE_TIMESTAMPS[0] - timedelta(microseconds=1)
    source_ts = EDGE_CASE_TIMESTAMPS[0]
    published_checksum = models.etag(b"id\n").upper()
    return [
        (
            "mirror/odd/a",
            1,
            f'"{models.etag(b"a").upper()}"',
            None,
            None,
            "aws:kms",
            "arn:aws:test",
            source_ts,
        ),
        (
            "mirror/odd/a/b",
            3,
            models.etag(b"a/b", 8),
            8,
            None,
            "AES256",
            None,
            stale_ts,
        ),
        (
            "mirror/odd/case",
            4,
            models.etag(b"case"),
            -1,
            None,
            "aws:kms",
            None,
            source_ts,
        ),
        (
            "mirror/odd/Case",
            4,
            models.etag(b"case"),
            None,
            None,
            "AES256",
            None,
            source_ts,
        ),
        ("mirror/odd/empty", 0, models.etag(b""), 5, None, "AES256", None, source_ts),
        (
            "mirror/odd/large",
            len(LARGE_CONTENT),
            models.etag(LARGE_CONTENT, 70_001),
            70_001,
            None,
            "AES256",
            None,
            source_ts,
        ),
        ("mirror/odd/exact", 5, "short", 2**62, None, "AES256", None, source_ts),
        ("mirror/", 0, "e", None, None, "AES256", None, source_ts),
        ("Mirror/odd/x.gz", 4, "e", None, None, "AES256", None, source_ts),
        (
            "hub/data/synth/mdm/customer/header-only",
            9,
            "e",
            None,
            published_checksum,
            "AES256",
            None,
            source_ts,
        ),
    ]


def generate_uri_template(rng: random.Random) -> str:
    prefix = rng.choice(
        [
            "gs://odd/",
            "s3://mirror/odd/",
            "s3://mirror/odd/",
            "//b/",
            "s3://",
            "s3:",
            "",
            "1x://b/",
            "s3://b",
        ]
    )
    tokens = [
        "{0:%Y/%m-%d}",
        "{:%H%M%S}",
        "{0:%y%j%%Y é}",
        "{{",
        "}}",
        "%d",
        "a",
        "/",
        "?q",
        "#f",
        "case",
    ] * 3
    tokens += [
        "{",
        "}",
        "{}",
        "{0}",
        "{0:}",
        "{1:%Y}",
        "{0:%b}",
        "{0:%}",
        "{x}",
        "{00:%Y}",
        "{0!s:%Y}",
    ]
    return prefix + "".join(rng.choices(tokens, k=rng.randint(0, 3)))


def generate_requests(rng: random.Random, count: int) -> list[tuple]:
    """Generate transfer requests, building the JSON as raw text to allow duplicate keys and arbitrary number formats."""
    invalid_values = [
        "null",
        "true",
        "1.5",
        '"1"',
        "7",
        "[]",
        "{}",
        '{"a": 1, "a": 2}',
        "1e-1",
    ]
    options = {
        "checksum": ['"true"', '"y"', '"TRUE"', '""', '"\\u0031"'],
        "chunk_size": [
            "1048576",
            "1048576.0",
            "2.097152e6",
            "5242880",
            "0",
            "-1",
            "4294967296",
        ],
        "max_workers": ["1", "3.0", "0", "-2", "100"],
        "kms_key_arn": ['"arn:aws:kms:test"', '" arn:aws"', '"ARN:AWS"', '""'],
        "Checksum": ["true"],
    }

    def sample_value(candidates: list[str]) -> str:
        return rng.choice(invalid_values if rng.random() < 0.03 else candidates)

    def build_json_object(members: list[tuple[str, str]]) -> str:
        members = members + [
            (name, sample_value(options[name]))
            for name in rng.choices(list(options), k=rng.randint(0, 3))
        ]
        serialized = [
            f'"{name}" :{value}'
            for name, value in rng.sample(members, len(members))
            if rng.random() > 0.02
        ]
        return sample_value(["{" + ",\n".join(serialized) + "}"])

    def generate_entry() -> str:
        key = rng.choice(
            [
                *EDGE_CASE_KEYS,
                "empty",
                "unreadable",
                "shorter",
                "exact",
                "large",
                "cut",
                "absent",
            ]
        )
        source = rng.choice(
            [
                generate_uri_template(rng),
                *["gs://odd/" + key.replace("{", "{{").replace("}", "}}")] * 6,
            ]
        )
        target = rng.choice(
            [generate_uri_template(rng), source.replace("gs://", "s3://mirror/")]
        )
        return build_json_object(
            [
                ("source_uri", sample_value([json.dumps(source)])),
                ("target_uri", sample_value([json.dumps(target)])),
            ]
        )

    def generate_payload() -> str:
        entry_arrays = [
            f"[{', '.join(generate_entry() for _ in range(rng.choice([0, 1, 1, 2, 3, 12])))}]"
            for _ in range(rng.randint(1, 2))
        ]
        return build_json_object(
            [("objects", sample_value([array])) for array in entry_arrays]
            + [("defaults", build_json_object([]))] * rng.randint(0, 1)
        )

    huge_object_payload = '{"objects": [{"source_uri": "gs://odd/huge", "target_uri": "s3://b/huge", "chunk_size": 6000000}]}'
    malformed_payloads = [
        None,
        "",
        " ",
        f"{huge_object_payload} x",
        f"{huge_object_payload}]",
        f"{huge_object_payload},1",
        f"{huge_object_payload}{huge_object_payload}",
        huge_object_payload[:-1] + ",}",
        '{"objects": NaN}',
    ]
    payloads = [
        f" {huge_object_payload}\n",
        *malformed_payloads,
        *[generate_payload() for _ in range(count)],
    ]
    rows = [
        (
            -index,
            rng.choice([None, "", "a", "A"]),
            rng.choice(EDGE_CASE_TIMESTAMPS),
            text,
        )
        for index, text in enumerate(payloads, 1)
    ]
    return rows + rows[::5]


def _copies(rng: random.Random) -> list[tuple]:
    uris = [
        "gs://odd/a",
        "gs://odd/a?v=2",
        "gs://odd/{x}.*",
        "gs://odd",
        "odd/a",
        "",
        "s3://mirror/odd/a",
    ]
    statuses = ["COPY_FAILED"] * 4 + [
        "COPY_SUCCESS_SIZE_MATCHED",
        "COPY_SUCCESS_SIZE_MISMATCHED",
        "copy_failed",
    ]
    durations = [
        None,
        float("nan"),
        float("inf"),
        -1.0,
        0.0,
        4e-7,
        6e-7,
        300.0,
        300.0,
        600.0,
        90_000.25,
    ]
    rows = [
        (
            *(-index, rng.randint(-40, -1), rng.randint(1, 3)),
            datetime(2024, 3, 9, 20)
            + timedelta(
                minutes=5 * rng.randint(0, 100), microseconds=rng.choice([0, 0, 0, 1])
            ),
            *rng.choices(uris, k=2),
            *(
                rng.choice([None, 0, 1 << 20, 1 << 26]),
                rng.choice([None, -1, 2]),
                rng.choice([None, True, False]),
            ),
            *(
                rng.choice([None, "", "arn:aws:test"]),
                rng.choice([None, -1, 0, 5 << 20, 1 << 38]),
                rng.choice(statuses),
            ),
            *(
                rng.choice([None, 0, 12]),
                rng.choice([None, "e"]),
                rng.choice(durations),
            ),
            rng.choice(
                [
                    None,
                    "",
                    "\nlater",
                    "odd/a and odd/a\r\nmore",
                    "no odd/{x}.* here",
                    "unknown",
                ]
            ),
        )
        for index in range(1, 400)
    ]
    return rows + rows[::4]


def _generate_lake_files(rng: random.Random) -> list[tuple]:
    values = [
        "007",
        "-0",
        "2147483648",
        "9223372036854775808",
        "1e5",
        "1.",
        "+1",
        " 1",
        '"1\n"',
        "１",
        "TRUE",
        "",
        '""',
    ]
    values += [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "2024-03-10 02:30:00",
        "2024-01-01 24:00:00",
        "1.50E-3",
        "x",
    ]
    texts = [
        "",
        " ",
        "plain",
        '"a,b"',
        '"say ""hi"""',
        '"two\r\nlines"',
        "back\\",
        "cr\rin",
        '5" disk',
        "é😀",
        '"\n\n"',
    ]

    def generate_csv(header: str, *columns: list[str], records: int = 25) -> str:
        lines = [
            ",".join(map(rng.choice, columns[: rng.choice([-1, *[None] * 9])]))
            for _ in range(records)
        ]
        return "".join(
            line + rng.choice(["\n", "\r\n", "\n\n", ",extra\n", *["\n"] * 8])
            for line in [header, *lines]
        )

    ids = ["1", "01", "2", "-7", "-8", "5000000000", "12.0", ""]
    birth_dates = ["", "1990-01-01", "1990-01-01", "1991-7-4"]
    files = {
        "customer/load_date=2024-02-29/quoted": BOM
        + generate_csv('"ID"," First_Name ",dob,id', ids, texts, birth_dates, values),
        "customer/x/load_date=2024-02-03/y/load_date=2023/z.gz": generate_csv(
            "citizenship,marital_status,id", texts, texts, ids
        ),
        "customer/load_date=2024-02-1/a b:c*[d]%41.csv": "\n\r\n"
        + generate_csv("marital_status,id", values, ids),
        "customer/load_date=2024-02-10/_a=b.csv": "id\n1\n",
        "customer/load_date=2024-02-10/x": 'id\n \n""\n3',
        "customer/load_date=2024-02-10/x/below-a-file": "id,id\n4,5\n",
        "customer/header-only": "id\n",
        "customer/blank-lines": "\n\r\n",
        "customer/mark-only": BOM,
        "Customer/it's=${x}/" + "表" * 100: "Customer_ID,,a.b,`c`,it's\n1,2,3,4,5\n",
        "no records/only.csv": "customer_id,other",
        "address/country=/a.csv": generate_csv(
            "street,postal_code,latitude,customer_id", texts, values, values, ids
        ),
        "address/country=usa/country=USA/b.csv": generate_csv(
            "country,town,longitude", texts, texts, values
        ),
        "address/country=a b%2F/c.csv": generate_csv("town", texts),
        "account/month=/x=1/year=07/a.csv": generate_csv(
            "opened,active,balance,account_no,tier", *[values] * 4, texts, records=4500
        ),
        "account/undated.csv": "tier\ngold",
        "": "no name",
    }
    files |= {
        f"customer/history/{index}": generate_csv(
            "id,last_name", ids[:3], ["", "a", "b"], records=2
        )
        for index in range(30)
    }
    files |= {
        f"types/{index}": f"only_{index},pair_{index // 2},c\n{value},{value},\n"
        for index, value in enumerate(values)
    }
    # Adjacent files share at least 70% of their column names, while the first and last share none.
    files |= {
        f"chain{index % 3}/{index}": ",".join(
            f"c{col_index}" for col_index in range(index, index + 7 + index % 2 * 3)
        )
        for index in range(12)
    }
    timestamps = [
        *EDGE_CASE_TIMESTAMPS,
        datetime(2024, 2, 15),
        *[datetime(2024, 1, day) for day in range(2, 12)],
    ]
    return [
        (f"hub/data/synth/mdm/{path}", rng.choice(timestamps), content)
        for path, content in files.items()
    ]


def _generate_customers(rng: random.Random) -> list[tuple]:
    def generate_name() -> str | None:
        return rng.choice(
            [
                rng.choice(EDGE_CASE_TEXTS),
                *["".join(rng.choices("aAé😀", k=rng.randint(1, 4)))] * 5,
            ]
        )

    birth_dates = [
        None,
        date(1, 1, 1),
        date(1924, 1, 1),
        date(1924, 1, 2),
        date(2006, 1, 1),
        *[date(1970, 1, 1)] * 9,
    ]
    ids = [-(2**63), 2**63 - 1, 5_000_000_000, *range(-200, -7)]
    rows = [
        (
            id_,
            generate_name(),
            generate_name(),
            rng.choice(birth_dates),
            rng.choice([*EDGE_CASE_TEXTS, "usa"]),
            rng.choice([*EDGE_CASE_TEXTS, "single"]),
            timestamp,
        )
        for id_, timestamp in zip(
            ids, rng.choices([None, *EDGE_CASE_TIMESTAMPS], k=len(ids))
        )
    ]
    return [*rows, (-1, "n" * 40_000, "Long", date(1970, 1, 1), "USA", "single", None)]


def _generate_saved_queries() -> list[tuple]:
    queries = {
        "quoted-name": 'SELECT max("ID") AS "a b", max(id) AS "A B" FROM customer; -- the end',
        "only-null": "SELECT max(first_name) FROM customer WHERE id IS NULL",
        "one/column": "/* every name */ SELECT first_name FROM customer",
        "backslash": r"SELECT count(*), 'it''s' FROM customer WHERE first_name IN ('\N', '\')",
        "two-statements": "SELECT 1; SELECT 2",
        "drop": "DROP TABLE customer",
        "insert": "WITH more AS (SELECT * FROM customer) INSERT INTO customer SELECT * FROM more",
        "bad-cast": "SELECT CAST(first_name AS int) FROM customer",
        "nothing": "",
    }
    return [(name, "../odd", "MASTER", sql) for name, sql in queries.items()]
