"""Small synthetic input tables covering edge cases and deliberately malformed values."""

from datetime import date, timedelta
from random import Random

from clinifeed.schema import BUSINESS_COLUMNS, FEED_HEADER

NAMES = [
    *(
        "Ann Lee",
        "ann lee",
        " Ann Lee\xa0",
        "Anne Lee",
        "An Lee",
        "Ann Lea",
        "Nan Lee",
        "a",
        "b",
    ),
    *("Zoë", "Zoe\u0308", "ΟΔΥΣ", "οδυς", "İpek", "ipek", "😀x", "😁x", "x"),
    *('"', '""', 'Al "B" C', '"Al"', "A|B", "back\\", '\\"', "#1", "NA", "", " ", "\t"),
    *("cr\r", "c\rr", "nul\0", '"nul\0"', "n" * 255, "n" * 254 + "   "),
]
MULTILINE_VALUES = ["two\nlines", "dos\r\nlines", "\n"]
CUSTOMERS = ["9000"] * 12 + [
    *(
        "007",
        "7",
        "7 ",
        " 7",
        "ab",
        "AB",
        "Ａ",
        "😀",
        "é" * 18,
        "",
        " ",
        "NULL",
        "it's",
    ),
    *(f"{number:04d}" for number in range(14)),
]
COUNTRIES = (
    ["USA"] * 6
    + ["AU"] * 3
    + [
        *(
            "US",
            "IND",
            "CI",
            "UK",
            " AU",
            "AU ",
            "AU\t",
            "USA\xa0",
            "au",
            "ınd",
            "ZZZ",
            "",
            " ",
            None,
        ),
    ]
)
CODES = ["007", "1E3", "V", "V ", " V", "NA", "", "     ", None]
DOCTORS = ["Dr A", "Dr A ", "dr a", "Dr B", "Dr C", "Dr|D", "", "\u3000", None]
BIRTH_DATES = [
    *(
        date(1900, 1, 1),
        date(1990, 1, 2),
        date(1990, 1, 2),
        date(2024, 1, 2),
        date(2050, 6, 1),
    ),
    *(date(1, 1, 1), date(1582, 10, 10), None),
]
OUTLIER_DATES = [
    date(1, 1, 8),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(9999, 12, 31),
    None,
    None,
]
LOAD_DATES = [date(2022, 1, 1), date(2023, 1, 1), date(2023, 2, 28), date(2024, 1, 1)]
BAD_DATES = [
    *(
        "20230230",
        "2023111",
        "202301011",
        "00000101",
        "20231301",
        "20230100",
        "2023-1-1",
    ),
    *(" 20230101", "20230101 ", "２０２３０１０１", "+2023101", "NaN", "", None),
]

# Two codes map to the same table, and one name requires path escaping.
COUNTRY_MAP = [
    ("USA", "United_States", True),
    ("US", "UNITED_STATES", False),
    ("AU", "Australia", True),
    ("IND", "India", True),
    ("UK", "United_Kingdom", False),
    ("CI", "Côte d'Ivoire/50%+[x]{y}=z", False),
    ("XX", "Never_Seen", True),
]


def generate_edge_case_tables(seed):
    rng = Random(seed)
    files, lines = _generate_archive(rng)
    stored_rows = [
        {
            "customer_id": customer_id,
            "customer_name": rng.choice([*NAMES, *MULTILINE_VALUES, None, None]),
            "country": rng.choice(COUNTRIES),
            "last_consulted_date": _generate_date(rng),
        }
        for customer_id in ["gone", *rng.sample(sorted(set(CUSTOMERS)), 20)]
    ]
    records = [
        {
            "record_id": record_id,
            "load_date": rng.choice(LOAD_DATES[1:]),
            **_generate_text_record(rng, wide=True),
        }
        for record_id in _ids(rng, 400)
    ]
    for duplicate, original in zip(records[:40], records[40:]):
        duplicate.update({name: original[name] for name in BUSINESS_COLUMNS})
    records[-1]["open_date"] = "20230101\n"
    return {
        "feed_files": files,
        "feed_lines": lines,
        "feed_records": rng.sample(records, len(records)),
        "staging_rows": _generate_history(rng),
        "stored_current_country": [*stored_rows, {"customer_id": "all null"}],
        "country_map": [
            {"code": code, "country_name": name, "allow_listed": allowed}
            for code, name, allowed in COUNTRY_MAP
        ],
    }


def _ids(rng, count):
    """Generate ascending IDs that start negative and have gaps of widely varying size."""
    ids = [-(2**45)]
    while len(ids) < count:
        ids.append(ids[-1] + rng.choice([1] * 12 + [7, 2**20, 2**43]))
    return ids


def _generate_date(rng):
    if rng.random() < 0.12:
        return rng.choice(OUTLIER_DATES)
    return date(2022, 1, 15) + timedelta(
        days=30 * rng.randrange(24) + rng.choice([0, 0, 1])
    )


def _generate_history(rng):
    rows = []
    for index, row_id in enumerate(_ids(rng, 500)):
        row = {
            "customer_name": rng.choice(NAMES + MULTILINE_VALUES),
            "customer_id": rng.choice([*CUSTOMERS, *[f"once-{index}"] * 8]),
            "open_date": rng.choice([date(2020, 1, 1)] * 5 + [date(2023, 1, 10)]),
            "last_consulted_date": _generate_date(rng),
            "vaccination_id": rng.choice(CODES),
            "dr_name": rng.choice(DOCTORS),
            "state": rng.choice(CODES),
            "country": rng.choice(COUNTRIES),
            "dob": rng.choice(BIRTH_DATES),
            "is_active": rng.choice(["A", "I", "", " ", None]),
        }
        if rows and rng.random() < 0.15:
            row = dict(rng.choice(rows))
        processed = index < 380 and rng.random() < 0.95
        rows.append(
            row
            | {
                "id": row_id,
                "processed": processed,
                "load_date": rng.choice(LOAD_DATES),
            }
        )
    return rng.sample(rows, len(rows))


def _generate_text_record(rng, wide):
    def format_or_corrupt_date(day, date_format):
        if day is None or rng.random() < 0.1:
            return rng.choice(BAD_DATES)
        return date_format.format(day)

    year_first = "{0.year:04}{0.month:02}{0.day:02}"
    day_first = "{0.day:02}{0.month:02}{0.year:04}"
    return {
        "customer_name": rng.choice([*NAMES, " NULL", None]),
        "customer_id": rng.choice([*CUSTOMERS, "1" * 19, "1" * 18 + " ", None]),
        "open_date": format_or_corrupt_date(date(2020, 2, 29), year_first),
        "last_consulted_date": format_or_corrupt_date(_generate_date(rng), year_first),
        "vaccination_id": rng.choice([*CODES, "12345    "]),
        "dr_name": rng.choice(DOCTORS + ["d" * 256] * wide),
        "state": rng.choice(CODES + ["12345\t"] * wide),
        "country": rng.choice([*COUNTRIES, "USA      ", "N/A"]),
        "dob": format_or_corrupt_date(
            rng.choice(BIRTH_DATES), day_first + rng.choice(["", "", " 00:00"])
        ),
        "is_active": rng.choice(["A", "I", "A ", "  ", "", None]),
    }


def _generate_archive(rng):
    names = list(FEED_HEADER)
    valid_headers = [
        ["", "H", *names],
        names,
        ["H", *names],
        ["", *names],
        [*names[:4], "H", *names[4:]],
    ]
    invalid_headers = [
        *(
            ["H", "", *names],
            ["H", "H", *names],
            [*names, ""],
            names[:9],
            names[::-1],
            [" "],
        ),
        *([name.lower() for name in names], ["", "", *names], ["", "H"]),
    ]
    contents = [
        _file(rng, header)
        for header in [
            *valid_headers,
            *valid_headers,
            ["", *names, "H"],
            *invalid_headers,
        ]
    ]
    base_file = contents[0]
    contents += [
        base_file,
        base_file,
        [base_file[0], *base_file[:0:-1]],
        [*base_file, base_file[-1]],
        ["", "", "\ufeff" + base_file[0], *base_file[1:]],
        ["\ufeff" + contents[1][0], *contents[1][1:], " ", "|"],
        [*base_file, "|D|too|many" + "|" * 9],
        _file(rng, valid_headers[0], wide=True),
        [base_file[0]],
        ["", ""],
        ["", ""],
        ["\ufeff", *base_file],
        ["\ufeff\ufeff" + base_file[0], *base_file[1:]],
    ]
    rng.shuffle(contents)
    file_ids = _ids(rng, len(contents) + 1)
    line_file_ids = [
        file_id for file_id, content in zip(file_ids, contents) for _ in content
    ]
    rng.shuffle(line_file_ids)
    line_iterators = {
        file_id: iter(content) for file_id, content in zip(file_ids, contents)
    }
    lines = [
        {
            "line_id": line_id,
            "file_id": line_file_id,
            "line_text": next(line_iterators[line_file_id]),
        }
        for line_id, line_file_id in zip(_ids(rng, len(line_file_ids)), line_file_ids)
    ]
    # The first file is missing from feed_files, and the last one has no lines.
    files = [
        {
            "file_id": file_id,
            "file_name": rng.choice(["a/feed.txt", "b/feed.txt", "feed.txt", ""]),
            "load_date": rng.choice(LOAD_DATES[2:]),
        }
        for file_id in file_ids[1:]
    ]
    return files, rng.sample(lines, len(lines))


def _file(rng, header, wide=False):
    def format_field(value):
        value = value or ""
        should_quote = "|" in value or value.startswith('"') or rng.random() < 0.05
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    lines = ["|".join(map(format_field, header))]
    for _ in range(15):
        record = {"": "", "h": "D", **_generate_text_record(rng, wide)}
        fields = [format_field(record.get(name.lower())) for name in header]
        lines.append("|".join(fields[: rng.choice([99] * 12 + [0, 3, 7])]))
    return [*lines, "|T|15"]
