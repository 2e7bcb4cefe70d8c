"""Generators for small tables of edge-case rows. All ids, paths and messages are synthetic.

Values are sampled from small pools, so ties, duplicates and shared keys are common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from linkloom.functions.lines import HEADER
from linkloom.sources.tables import TABLE_SCHEMAS


def make_household_id(name: str) -> str:
    """Return a well-formed household id."""
    return f"hY{name}".ljust(49, "x")


HOUSEHOLDS = [make_household_id(str(n)) for n in range(25)] + [make_household_id("📱")]
EDGE_CASE_DEVICES = [
    None,
    "",
    " ",
    "null",
    "a::b",
    "::",
    ":::",
    "d1:",
    ":d2",
    "d1::d1",
    'q"uo,te',
    '"',
    "back\\",
    "#1",
]
EDGE_CASE_DEVICES += [
    "1e3",
    "0000-00",
    " pad ",
    "gerät",
    "📱",
    "\uffee",
    "x" * 5000,
    make_household_id("0"),
    "d3::" + make_household_id("1"),
]
EDGE_CASE_INDIVIDUALS = [
    None,
    "",
    "0",
    "0",
    "0",
    "00",
    "0 ",
    "X",
    "é",
    "📱📱📱",
    "\uffee",
    "null",
    'a,"b"',
]
EDGE_CASE_HOUSEHOLDS = [
    None,
    "",
    "unmatched",
    "UNMATCHED ",
    "hYshort",
    make_household_id("2") + "=",
    "a::" + make_household_id("3"),
    ":h",
]

DATASETS = ["Cookie", "Mobile"]
FEED_PATHS = [
    *(
        f"staging/m_Incr_{dataset}_202403{day}_1.tsv"
        for dataset in DATASETS
        for day in (10, 11, 14)
    ),
    "staging/m_Incr_Cookie_20240311_copy (1)+%41[a]{b}*.tsv",
    "staging/m_Incr_cookie_20240229_1.tsv__",
    "staging/m_Incr__20240312_1.tsv",
    "staging/m_Incr_Cookie_20240313_set/k=v/chunk.tsv",
    "staging/Cookie_20240313_1.tsv",
    "staging/m_Incr_Cookie_20240325_1.tsv",
    "staging/m_Incr_Mobile_20240315_20240316-20240317.tsv",
    "staging/upload-20240325.tmp",
    "elsewhere/m_Incr_Cookie_20240309_1.tsv",
    "20240308_1.tsv",
]
BLANK_ROW_PATH = "staging/m_Incr_Cookie_20240312_blank.tsv"
EMPTY_FILE_PATHS = [
    "staging/delivery.done",
    "staging/m_Incr_Cookie_20240230_1.tsv",
    "staging/m_Incr_Cookie_2024031_1.tsv",
    "staging/m_Incr_Cookie_202403111_1.tsv",
    "staging/m_Incr_Cookie_00000101_1.tsv",
    "staging/m_Incr_Cookie_+2024031_1.tsv",
    "staging/m_Incr_Radio_20240301_1.tsv",
    "inbox/m_Incr_Cookie_２０２４０３１１_1.tsv",
    "___",
    "",
]
REFRESH_PATHS = [
    *(
        f"refresh/m_Full_{dataset}_2024{day}_1.tsv"
        for dataset in DATASETS
        for day in ("0120", "0211", "0305")
    ),
    "20240305_1.tsv",
    "refresh/undated.tsv",
]


def _generate_feed_row(rng: random.Random) -> tuple:
    def sample_value(typical_values: list, edge_cases: list) -> str | None:
        return rng.choice(edge_cases if rng.random() < 0.2 else typical_values)

    individual = rng.randrange(150)
    household = (
        HOUSEHOLDS[individual % len(HOUSEHOLDS)] if individual < 40 else "UNMATCHED"
    )
    return (
        sample_value(
            [f"d{individual}", f"d{individual // 2}", "kiosk"], EDGE_CASE_DEVICES
        ),
        sample_value([f"XY{individual}"], EDGE_CASE_INDIVIDUALS),
        sample_value([household], EDGE_CASE_HOUSEHOLDS + HOUSEHOLDS[:2]),
    )


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    rows = [(rng.choice(FEED_PATHS), *_generate_feed_row(rng)) for _ in range(900)]
    source_rows = [row[1:] for row in rows if row[0] == FEED_PATHS[0]]
    for suffix, duplicates in (
        ("again", source_rows * 2),
        ("thrice", source_rows),
        ("half", source_rows[::2]),
        ("one", source_rows[:1]),
    ):
        rows += [
            (f"staging/m_Incr_Cookie_20240310_{suffix}.tsv", *ids) for ids in duplicates
        ]
    blank_rows = [
        (FEED_PATHS[1], None, " ", ""),
        (FEED_PATHS[1], " ", " ", " "),
        (BLANK_ROW_PATH, None, None, None),
    ]
    return rows + rows[:50] + blank_rows


def _generate_staged_files(rng: random.Random) -> list[tuple]:
    base_time = datetime(2024, 3, 15, 2)
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(hours=-2),
        timedelta(hours=4),
        timedelta(days=-3),
    ]
    paths = [
        *FEED_PATHS,
        *EMPTY_FILE_PATHS,
        *REFRESH_PATHS,
        BLANK_ROW_PATH,
        "staging/m_Incr_Cookie_20240310_half.tsv",
    ]
    return [
        (
            path,
            rng.choice([0, 1, 2**27, 2**27 + 1, 2**40]),
            base_time + rng.choice(offsets),
        )
        for path in paths
    ]


def _generate_raw_lines(rng: random.Random) -> list[tuple]:
    def generate_valid_lines(count: int) -> list[str]:
        return [
            "\t".join(value or "" for value in _generate_feed_row(rng))
            for _ in range(count)
        ]

    lines_by_path = {
        "in/good/m_Incr_Cookie_20240301_1.tsv": [
            HEADER,
            *generate_valid_lines(40),
            "",
            " \t ",
            "\t\t\t\t",
            HEADER,
            *generate_valid_lines(5),
        ],
        "in/good/m_Incr_Cookie_20240301_2 +%.tsv": [
            "\ufeff" + HEADER.upper(),
            *generate_valid_lines(9),
            '"a\tb"\tc',
            '"a\tb"\tc',
        ],
        "in/good/m_Incr_Cookie_20240325_3.tsv": [HEADER, "cut"],
        "in/good/nested/m_Incr_Mobile_20240302_1.tsv": ["", *generate_valid_lines(3)],
        "in/good/template.tsv": [HEADER, " "],
        "in/headless/m_Incr_Mobile_20240302_1.tsv": generate_valid_lines(4),
        "in/headless/m_Incr_Mobile_20240302_2.tsv": [
            "only one field",
            *generate_valid_lines(4),
        ],
        "in/short/m_Incr_Cookie_20240303_1.tsv": [
            HEADER + " ",
            *generate_valid_lines(5),
            "a\tb",
            "a\tb",
            "a,b,c",
        ],
        "in/short/export.tsv": [HEADER, *generate_valid_lines(2)],
        "in/long/m_Incr_Cookie_20240303_1.tsv": [
            "\ufeff\ufeff" + HEADER,
            "a\tb\tc\t",
            '"a\tb"\tc\td',
        ],
        "in/undated/m_Incr_Cookie_20240332_1.tsv": [
            HEADER.replace("i", "İ"),
            *generate_valid_lines(2),
        ],
        "in/today/m_Incr_Cookie_20240325_1.tsv": [HEADER, *generate_valid_lines(2)],
        "in/bare/m_Incr_Cookie_20240304_1.tsv": [""],
        "m_Incr_Cookie_20240305_1.tsv": [HEADER, *generate_valid_lines(2)],
    }
    rows = [
        (path, line_number, line)
        for path, lines in lines_by_path.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


def make_stored_edge(
    individual: str, node: str, edge_date: date, edge_type: str | None = None
) -> tuple:
    """Build an edge store row, using default values for the remaining columns."""
    edge_type = edge_type or ("detach" if individual == "LV0" else "merge")
    node_type = "COOKIE" if node.startswith("NM") else "DEVICE"
    return (
        "LV",
        individual,
        "INDL",
        "LV",
        "DT",
        individual[2:4],
        node[:2],
        node,
        node_type,
        edge_date,
        edge_type,
    )


def _generate_stored_edges(rng: random.Random) -> list[tuple]:
    dates = [
        date(2024, 2, 5) + timedelta(n)
        for n in (0, 1, 2, 6, 9, 10, 11, 15, 20, 21, 26, 27, 28, 29, 34, 35)
    ]
    edge_case_individuals = [
        "",
        "LV",
        "LV0 ",
        " LVXY1",
        "LV📱",
        "LV\uffee",
        "NMd1",
        'LVa,"b"',
        "LVtwo\nlines",
    ]
    edge_case_nodes = [
        "",
        "NM",
        "MBnull",
        "MB00-0",
        "NMHYx",
        "NMUnMatched",
        "NM pad",
        "LVXY1",
    ]
    edge_case_nodes += ["NM📱", "NM\uffee", "MB\\", "NMa\r"]
    links = [
        (f"LVXY{n}", f"{provider}d{rng.choice([n, n, n // 2])}")
        for n in range(150)
        for provider in ("NM", "MB")
    ]
    links += [
        (f"LVXY{n}", f"NMkiosk{degree}")
        for degree in (9, 10, 11, 12, 40)
        for n in rng.sample(range(150), degree)
    ]
    links += [
        (f"LVchain{n + step}", f"MBchain{n}") for n in range(45) for step in (0, 1)
    ]
    links += [
        (f"LVfarm{a}", f"MBfarm{b}")
        for a in range(6)
        for b in range(6)
        if rng.random() < 0.8
    ]
    links += [
        (f"LVladder{n}", f"NMladder{n + step}") for n in range(25) for step in range(3)
    ]
    links += [
        (rng.choice(edge_case_individuals), rng.choice(edge_case_nodes))
        for _ in range(30)
    ]
    rows = [
        make_stored_edge(*link, rng.choice(dates))
        for link in links
        for _ in range(rng.randint(1, 4))
    ]
    rows += [
        make_stored_edge("LV0", rng.choice(links)[1], rng.choice(dates))
        for _ in range(90)
    ]
    rows += [make_stored_edge("LV0", "NMnever", dates[0])]
    for row in rng.sample(rows, 40):
        custom_value = rng.choice([None, "", row[5]])
        node_type = rng.choice(["COOKIE", "DEVICE", ""])
        edge_type = rng.choice([row[10], "merge", "detach", "Merge/1", ""])
        rows.append((*row[:5], custom_value, *row[6:8], node_type, row[9], edge_type))
    return rows


def _generate_audit_tables(rng: random.Random) -> dict[str, list[tuple]]:
    offsets = [timedelta(microseconds=offset) for offset in (-1, 0, 700_000)]
    start_times = [
        datetime(2024, 3, day, 2) + offset for day in (10, 24) for offset in offsets
    ]
    timestamps = [
        *start_times,
        datetime(2024, 3, 24, 3, 0, 0, 500_000),
        datetime(2024, 2, 5),
    ]
    source_paths = [
        None,
        "",
        *FEED_PATHS,
        *REFRESH_PATHS[:2],
        "gone/m_Incr_TV_20240301_1",
    ]
    entries = []
    for entry_id in range(-2, 160):
        parent_id = (
            entry_id - 1
            if 100 < entry_id < 140
            else rng.choice([None, 0, 0, 999, entry_id, rng.randrange(160)])
        )
        parent_id = {150: 151, 151: 152, 152: 150, 153: 152}.get(entry_id, parent_id)
        paths = rng.choice(source_paths), rng.choice([None, "", "sor/"])
        entry_times = (
            rng.choice([None, *timestamps]),
            rng.choice(start_times),
            rng.choice([None, *timestamps]),
        )
        process = rng.choice([0, 1, 2, 2, 2, 3, 4, 5])
        status = rng.choice([1, 2, 2, 2, 3, 3, 4])
        entries.append(
            (entry_id, *paths, 0, None, *entry_times, process, status, parent_id, 0)
        )
    messages = [
        None,
        "",
        " Disk 12 full ",
        "DISK 7 FULL\nat line 3",
        "Ärger ٣\t",
        "\nlate",
        "📱",
        "\uffee",
    ]
    status_codes = [1, 2, 3, 3]
    details = [
        (n, rng.randrange(170), rng.choice(status_codes), rng.choice(messages))
        for n in range(200)
    ]
    updates = [
        (
            rng.randrange(170),
            rng.choice(status_codes),
            rng.choice(timestamps),
            rng.choice(messages),
        )
        for _ in range(400)
    ]
    return {
        "process_log": entries,
        "process_detail_log": details,
        "status_updates": updates,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "staged_files": _generate_staged_files(rng),
        "feed_rows": _generate_feed_rows(rng),
        "refresh_rows": [
            (rng.choice(REFRESH_PATHS), *_generate_feed_row(rng)) for _ in range(900)
        ],
        "raw_lines": _generate_raw_lines(rng),
        "stored_edges": _generate_stored_edges(rng),
        **_generate_audit_tables(rng),
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
