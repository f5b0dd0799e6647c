"""Generate a small warehouse of edge cases. All names, titles and malformed lines are synthetic.

The data spans a leap day, a month boundary and an hour skipped by daylight saving time. It is
skewed: one page accounts for a third of the view count rows.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from hitparade.layout import Grain, source_name
from tests.helpers import TABLE_SCHEMAS, create_arrow_table

DOMAINS = ["aa"] * 6 + [
    "aa.m",
    "aa.m",
    "aa.",
    "aa.m.",
    "aa.main",
    "bb.m.x.y",
    "m",
    ".m",
    "",
    None,
]
TITLES = [
    *(f"Page_{number}" for number in range(40)),
    *(
        "",
        " ",
        "_",
        "-",
        "null",
        "a",
        "b",
        "ab",
        "A,B",
        "back\\slash\\",
        "two\nlines",
        "tab\there",
    ),
    *(
        '"',
        '"Quoted"',
        '"Open',
        'Mid"dle',
        '"A"_b',
        " lead",
        "trail ",
        "in ner",
        "in_ner",
        "#hash",
    ),
    *(
        "Caf\u00e9",
        "Cafe\u0301",
        "CAF\u00c9",
        "Caf%C3%A9",
        "Caf%c3%a9%",
        "Caf%C3",
        "Caf%25C3%25A9",
    ),
    *(
        "C++",
        "C%2B%2B",
        "100%",
        "\U0001f33f",
        "\U0001f33fx",
        "\uff5e",
        "\ufffd",
        "%EF%BF%BD",
    ),
    *(
        "Talk:One",
        "talk:One",
        ":One",
        "T4lk:One",
        "Talk%3AOne",
        "Tool:A:B",
        "x" * 900 + "y",
        None,
    ),
]
VIEWS = [1] * 8 + [2, 2, 3, 5, 8, 40, 130, 900, 0, -1, None, 3_000_000_000]
NUMBERS = ["1"] * 8 + [
    "2",
    "3",
    "+4",
    "-2",
    "007",
    "",
    "x",
    "1.5",
    "\t1",
    "\u0663",
    "9" * 20,
]
BLOCKLIST_ROWS = [
    *(
        ("aa", title)
        for title in ("Page_1", "Page_1", "Caf\u00e9", "a", "", "x" * 901, None)
    ),
    *(
        ("aa.m", "Page_2"),
        ("aa.m", "\U0001f33f"),
        ("", "C++"),
        (None, "Page_3"),
        ("cc", "Page_4"),
    ),
]
NEXT_BLOCKLIST_LINES = [
    "aa Page_1",
    "aa Page_5 surplus",
    'aa "in ner"',
    'aa "Open',
    "aa",
    " a",
    "",
    "\t",
]
HOURS = Grain.HOUR.periods(datetime(2020, 2, 28, 5), datetime(2020, 3, 9, 20))
MISSING_HOURS = {datetime(2020, 3, 1, 4), *Grain.DAY.hours_of(datetime(2020, 3, 3))}


def generate_tables():
    rng = random.Random(7)
    return {
        "view_counts": _generate_view_counts(rng),
        "dump_lines": _generate_dump_lines(rng),
        "blocklist": BLOCKLIST_ROWS,
        "blocklist_lines": [(line,) for line in NEXT_BLOCKLIST_LINES],
        "report_objects": _generate_report_objects(rng),
        "run_requests": _generate_run_requests(rng),
    }


def write(output_dir, rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_view_counts(rng):
    rows = []
    for hour in sorted(set(HOURS) - MISSING_HOURS):
        first_arrival = hour + timedelta(
            minutes=rng.choice([70, 90, 91, 120, 120.01, 400])
        )
        arrivals = [first_arrival] * 8 + [
            first_arrival + timedelta(hours=rng.choice([3, 30, 100]))
        ]
        pages = [(rng.choice(DOMAINS), rng.choice(TITLES)) for _ in range(20)]
        if hour.hour % 8 == 2:
            pages += [("aa", title) for title in rng.sample(TITLES, 40)]
        for page in pages + [("aa", "Page_0")] * 13:
            size = rng.choice([0, 0, 512, -1, None])
            rows.append((*page, rng.choice(VIEWS), size, hour, rng.choice(arrivals)))
    tied_rows = [("tied", f"Page_{n}", 1, 0, HOURS[30], HOURS[31]) for n in range(60)]
    null_view_rows = [
        ("unknown", f"Page_{n}", None, None, HOURS[50], HOURS[51]) for n in range(30)
    ]
    return rows + tied_rows + null_view_rows


def _generate_dump_lines(rng):
    hours = Grain.HOUR.periods(datetime(2020, 1, 21), datetime(2020, 1, 22, 11))
    hours += [
        datetime(2020, 2, 29, 23),
        datetime(2020, 3, 1, 4),
        datetime(2020, 3, 8, 2),
    ]
    titles = [title for title in TITLES if title is not None and "\n" not in title] + [
        '"in ner"'
    ]
    rows = []
    for hour in hours:
        for _ in range(80):
            fields = [rng.choice(DOMAINS) or "", rng.choice(titles)]
            fields += [rng.choice(NUMBERS) for _ in range(3)]
            field_count = rng.choice([4] * 9 + [0, 1, 3, 5])
            rows.append((source_name(hour), " ".join(fields[:field_count])))
    rows += [(source_name(datetime(2020, 3, 2, 6)), line) for line in ("", " \t ")]
    invalid_paths = [
        "2020/2020-01/sums.txt",
        "2020/2020-01/pageviews-20200123-000000.gz.tmp",
        "2020/2020-01/pageviews-20200123-003000.gz",
        "2020/2020-01/pageviews-20200123-240000.gz",
        "2020/2020-02/pageviews-20200230-000000.gz",
        "2020/2020-02/pageviews-20200121-110000.gz",
        "old/2020/2020-01/pageviews-20200121-110000.gz",
        "../pageviews-20200121-110000.gz",
    ]
    return rows + [(path, "aa Stray 1000 0") for path in invalid_paths]


def _generate_report_objects(rng):
    rows = [
        ("hourly/format=csv/year=2020/month=3/day=1/hour=5/_SUCCESS", 0, HOURS[0]),
        ("hourly/format=csv/year=2020/month=02/day=30/hour=05/_SUCCESS", 0, HOURS[0]),
        ("hourly/format=csv/year=2020/month=03/day=01/_SUCCESS", 0, HOURS[0]),
        (
            "hourly/format=parquet/year=2020/month=03/day=01/hour=07/_SUCCESS",
            0,
            HOURS[0],
        ),
    ]
    dump_days = [datetime(2020, 1, 21), datetime(2020, 1, 22)]
    for grain in Grain:
        for period in grain.periods_spanning(HOURS) + dump_days:
            filename = rng.choice(["_SUCCESS"] * 3 + ["._SUCCESS.crc", "part-0.csv.gz"])
            written_at = period + timedelta(hours=grain.hour_count + 1)
            rows.append((f"{grain.report_folder(period)}/{filename}", None, written_at))
    return rows


def _generate_run_requests(rng):
    time_formats = [
        "%Y-%m-%d",
        "%Y-%m-%dT%H",
        "%Y-%m-%d %H:30",
        "%Y-%m-%dT%H:59:59-05:00",
    ]
    invalid_times = [
        "",
        "2020-02-30",
        "2020-03-01T24",
        "2020-03-01T01:60",
        "2020-03-01\n",
        "2020-3-1",
    ]
    rows = []
    for request_id in rng.sample(range(-50, 1000), 400):
        hour = rng.choice(HOURS[::7] + [datetime(2020, 3, 8, 2)] * 15)
        raw_time = rng.choice(
            [hour.strftime(fmt) for fmt in time_formats] * 12 + invalid_times + [None]
        )
        rows.append(
            (
                request_id,
                hour + timedelta(hours=rng.choice([1, 1.5, 2, 8, 40, 200])),
                raw_time,
                rng.choice([None, "True", "on", "Y", "0", "no", "F"] * 3 + [" true"]),
                rng.choice(
                    [None, "1", "+3", "0", "-1", "2000", str(2**63 - 1)] * 3 + ["2.5"]
                ),
                rng.choice([None, "false", "n", "yes", "1"] * 4 + [""]),
            )
        )
    return rows
