"""Small raw test tables with ties, skewed keys, duplicates and extreme values.

All data here is synthetic, including the malformed CSV, JSON and log text.
"""

import json
import random
from datetime import datetime, timedelta

from reeltally.sources.tables import MOVIE_FIELDS

BOM = "\ufeff"
# Ten seconds before daylight saving time skips an hour in North America.
START = datetime(2025, 3, 9, 1, 59, 50)
HEADER = ",".join(MOVIE_FIELDS)

# Value pools for each movie field, as (typical values, edge cases).
_MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    "1e3",
    "7d",
    "NaN",
    "7\n",
    "\t7",
    ".5",
    "5.",
    "1,204",
    "٧",
]
_COUNTS = (
    ["0", "0", "999", "1000", "1000", "2500", "40000"],
    [
        *_MALFORMED_NUMBERS,
        "-1",
        "-0.9",
        "+1000",
        "999.9",
        " 1500.7 ",
        "4294967296",
        str(2**63),
    ],
)
_EDGE_CASE_LISTS = [
    None,
    "",
    "/",
    " ",
    "Unknown",
    " Unknown /A",
    "NA",
    "nan",
    "A/A/ A",
    "a//B/",
]
_EDGE_CASE_LISTS += [
    "\tA/B\u00a0",
    "\u3000Unknown",
    "É/E\u0301",
    "A B/ 雾 /\U0001f39e/～",
]
_VALUES = {
    "title": (
        [f"Title {number}" for number in range(60)],
        [
            None,
            "",
            "   ",
            " TITLE 1 ",
            'a "b", c',
            "two\r\nlines",
            "end\\",
            "\r",
            "É",
            "é",
            '"',
        ],
    ),
    "original_title": (
        [None, *(f"title {n}" for n in range(40))],
        ["", " ", "\t", BOM + "x"],
    ),
    "year": (
        ["1989", "1990", "1994", "1999", "2000", "2000", "2005"],
        [
            *_MALFORMED_NUMBERS,
            "1879",
            "1880",
            "2030",
            "2030.9",
            "2031",
            " 1994.0",
            "-1",
            str(2**31),
        ],
    ),
    "rating_score": (
        ["0", "0.0", "5.2", "5.25", "7", "7.0", "8.1", "10"],
        [*_MALFORMED_NUMBERS, "-0.0", "-0.1", "10.01", " +6.005 ", "0.0001", "9" * 400],
    ),
    "rating_count": _COUNTS,
    "collect_count": _COUNTS,
    "genres": (["A", "A/B", "B / A", "C", "A/C/D"], _EDGE_CASE_LISTS),
    "countries": (["A", "X", "X/Y", "Y/Z/X"], _EDGE_CASE_LISTS),
    "directors": (
        ["Hot", "Hot", "Hot/P", "P/Q", "Q/R/S", "S", "T/U", "Hot/Q/V"],
        _EDGE_CASE_LISTS,
    ),
    "summary": (
        ["one two two", "two three", "Two, four.", "雾谭 one", "x" * 64, "x" * 65],
        [
            None,
            "",
            "\n",
            'say ""hi""\\"',
            "a\rb\r\nc\x00d",
            "#1 e\u0301 3rd\u2028",
            "last\r",
        ],
    ),
}


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all raw tables, each with its rows in random order."""
    rng = random.Random(seed)
    tables = {
        "movie_rows": [{"row_no": 3 * n, **_generate_movie(rng)} for n in range(900)],
        "movie_updates": _add_duplicates(rng, _generate_updates(rng)),
        "movie_files": _generate_movie_files(rng),
        "bench_files": _generate_bench_files(rng),
        "bench_timings": _add_duplicates(rng, _generate_timings(rng)),
        "load_tests": _generate_load_tests(rng),
        "load_requests": _add_duplicates(rng, _generate_requests(rng)),
        "text_lines": _generate_text_lines(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _pick_skewed_key(rng, other_keys):
    return 7 if rng.random() < 1 / 3 else rng.choice(other_keys)


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 100


def _generate_movie(rng, ids=600):
    fields = {
        name: rng.choice(edge_cases if rng.random() < 0.2 else typical_values)
        for name, (typical_values, edge_cases) in _VALUES.items()
    }
    return {
        "movie_id": _pick_skewed_key(rng, [None] * 10 + list(range(-20, ids))),
        **fields,
    }


def _generate_updates(rng):
    timestamps = [
        None,
        *(START - timedelta(days=days) for days in (0, 0, 1, 8, 9, 100, 400)),
    ]
    return [
        {
            "update_id": n,
            "fetched_at": rng.choice(timestamps),
            **_generate_movie(rng, ids=100),
        }
        for n in range(500)
    ]


def _generate_csv_record(rng):
    values = [
        "" if value is None else str(value) for value in _generate_movie(rng).values()
    ]
    values[0] = rng.choice([values[0]] * 20 + [" 8 ", "9.0", "x", str(2**63)])
    values = (values + ["extra"])[: rng.choice([11] * 12 + [1, 5, 8, 12])]

    def format_field(value):
        can_skip_quotes = not value.startswith('"') and not set(value) & set(",\r\n")
        return (
            value
            if can_skip_quotes and rng.random() < 0.8
            else '"' + value.replace('"', '""') + '"'
        )

    return ",".join(map(format_field, values))


def _generate_movie_files(rng):
    contents = [
        "",
        BOM,
        "\n\r\n",
        HEADER,
        HEADER + "\r\n",
        ' \n \n""\n',
        "a,,a\n1,2.5,2147483648",
    ]
    contents.append(HEADER + '\n9001,Cut,,2000,7,1000,1,"A/Cut\n')
    quoted_header = ",".join(f'"{name}"' for name in MOVIE_FIELDS)
    for header in [
        HEADER,
        BOM + quoted_header,
        "\n" + HEADER,
        HEADER + ",more",
        HEADER.upper(),
    ]:
        lines = [header, *(_generate_csv_record(rng) for _ in range(120))]
        contents.append(
            "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)
        )
    contents += [contents[-1][:-70], contents[-2], contents[-2], ""]
    return [
        {"file_id": 2 * n, "file_name": f"movies-{n % 5}.csv", "content": content}
        for n, content in enumerate(contents)
    ]


def _generate_result_text(rng):
    record = {
        "engine": rng.choice(["solo", "群集", 5, None]),
        "executors": rng.choice([0, 1, 2] * 6 + [4, -1, 2.0, "1", True, None, 2**31]),
        "runs_seconds": rng.choice(
            [[1.5, 2], [], [None, 1e-7], ["1"], [1, [2]], 3, None]
        ),
        "average_seconds": rng.choice([1.25, 2.5, 3, 10.1] * 4 + [0, -1, "2", None]),
        "result_rows": rng.choice([44, 2**40, 1.5, 2**64]),
        "note": {"text": "again {warm}", "executors": 9},
    }
    record.pop(rng.choice([*record, *["nothing"] * 20]), None)
    text = json.dumps(record, ensure_ascii=False)
    malformed = [
        text[:-9],
        text + " {}",
        text[:-1] + ",}",
        text.replace('"', "'"),
        f"[{text}]",
    ]
    return rng.choice(
        [text] * 30 + malformed + ["", "{}", "null", '{"average_seconds": NaN}']
    )


def _generate_bench_files(rng):
    lines = [
        "25/03/09 02:30:00 INFO A: WARN",
        "25/03/09 01:00:00 WARN B: x",
        "plain",
        "",
    ]
    lines += [
        "24/02/29 23:59:59 ERROR C",
        "25/02/29 00:00:00 ERROR D",
        "25/01/01 24:00:00 WARN E",
    ]
    lines += [
        "25/01/01 00:00:60 INFO F",
        "25/01/01 00:00:00 WARN",
        " 25/01/01 00:00:00 INFO G",
    ]
    lines += [
        "99/12/31 00:00:00 WARNING H",
        "00/01/01 00:00:00 info I",
        "a3_result_json={}",
    ]
    files = []
    for file_id in range(250):
        name = rng.choice(["r.json", "r.JSON", "r.json.log", "r.log", "json"])
        if name.lower().endswith(".json"):
            content = _generate_result_text(rng).replace(", ", ",\r\n ") + rng.choice(
                ["", "\n"]
            )
        else:
            count = rng.choice([0, 1, 1, 1, 2])
            result_lines = [
                f"> A3_RESULT_JSON={_generate_result_text(rng)} done"
                for _ in range(count)
            ]
            log_lines = rng.choices(lines, k=rng.randrange(8)) + result_lines
            content = rng.choice(["\n", "\r", "\r\n"]).join(
                rng.sample(log_lines, len(log_lines))
            )
        files.append(
            {
                "file_id": file_id,
                "trial_id": _pick_skewed_key(rng, [None, *range(20)]),
                "file_name": name,
                "content": rng.choice(["", "", BOM]) + content,
            }
        )
    return files


def _generate_timings(rng):
    seconds = [1.0, 1.0, 1.5, 2.0, 4.25, 9.0] * 3 + [
        0.0,
        -3.0,
        None,
        float("nan"),
        float("inf"),
    ]
    return [
        {
            "record_id": record_id,
            "trial_id": _pick_skewed_key(rng, [None, *range(100)]),
            "workload": rng.choice(
                ["hot"] * 5 + ["Hot", "hot ", "", None, f"w{record_id}"]
            ),
            "engine": rng.choice(["solo", '群"集\n', ""]),
            "executors": rng.choice([0, 1, 1, 1, 2, 8]),
            "runs_seconds": rng.choice(
                [None, *(rng.choices(seconds, k=k) for k in (0, 1, 2, 2, 4, 4))]
            ),
            "result_rows": rng.choice([44, 44, 44, 45, None]),
            "recorded_at": rng.choice(
                [None, *(START + timedelta(hours=h) for h in range(20))]
            ),
        }
        for record_id in range(600)
    ]


def _generate_load_tests(rng):
    return [
        {
            "test_id": test_id,
            "url": rng.choice(["http://a.test/", "http://A.test/", "http://b.test/"]),
            "planned_requests": rng.choice([0, 38, 40, 42]),
            "concurrency": rng.choice([1, 2, 8]),
            "timeout_seconds": 5.0,
            "started_at": START + timedelta(seconds=rng.choice([0, 0, 0, -1.5, 9999])),
        }
        for test_id in range(2, 44)
    ]


def _generate_requests(rng):
    rows = []
    for request_id in range(2400):
        test_id = _pick_skewed_key(rng, range(40))
        seconds = 2.5 * rng.randrange(900 if test_id == 7 else 40)
        statuses = [500] if test_id == 3 else [200, 200, 200, 299, 199, 300, None]
        rows.append(
            {
                "request_id": request_id,
                "test_id": test_id,
                "finished_at": START + timedelta(0, seconds, rng.choice([0, 0, 0, 1])),
                "status": rng.choice(statuses),
                "duration_seconds": rng.choice(
                    [2.5, 5.0, 0.25, 0.0, -1.0, 4e-7, 6e-7, 31.0]
                ),
            }
        )
    return rows


def _generate_text_lines(rng):
    words = ["the"] * 5 + [
        "",
        "The",
        "the,",
        "a\tb",
        "\u3000",
        "é",
        "e\u0301",
        "雾",
        BOM,
    ]
    return [
        {
            "line_no": 5 * n,
            "file_name": f"text-{n % 3}.txt",
            "line_text": " ".join(rng.choices(words, k=rng.randrange(7))),
        }
        for n in range(300)
    ]
