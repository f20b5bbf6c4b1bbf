"""Builders for small test feeds. All names, ids and texts are synthetic."""

import csv
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from grantmill.schemas import FEED_FILES, FEED_SCHEMAS, SUPPLEMENTAL_FEED_SCHEMAS
from grantmill.sources.feeds import get_feed_schema


def grant(patent_id, date="2020-06-15", title="Widget", withdrawn=0, **extra_fields):
    return dict(
        patent_id=patent_id,
        patent_date=date,
        patent_title=title,
        withdrawn=withdrawn,
        **extra_fields,
    )


def inventor(
    patent_id,
    inventor_id,
    position=0,
    place="US",
    first="Ada",
    last="Quill",
    **extra_fields,
):
    return dict(
        patent_id=patent_id,
        inventor_id=inventor_id,
        inventor_sequence=position,
        location_id=place,
        disambig_inventor_name_first=first,
        disambig_inventor_name_last=last,
        **extra_fields,
    )


def assignee(
    patent_id,
    assignee_id,
    position=0,
    organization="Acme",
    first=None,
    last=None,
    place="US",
):
    return dict(
        patent_id=patent_id,
        assignee_id=assignee_id,
        assignee_sequence=position,
        disambig_assignee_organization=organization,
        disambig_assignee_individual_name_first=first,
        disambig_assignee_individual_name_last=last,
        location_id=place,
    )


def cpc_classification(patent_id, section, position=0, **extra_fields):
    return dict(
        patent_id=patent_id, cpc_section=section, cpc_sequence=position, **extra_fields
    )


def locations(*countries):
    """Build one location record per country, using the country code as its id."""
    return [
        dict(location_id=country, disambig_country=country) for country in countries
    ]


def write_feed(path: Path, name: str, records) -> None:
    """Write one Parquet file, assigning ``line_no`` in input order to records that lack it."""
    rows = [
        {"line_no": line_no, **record}
        for line_no, record in enumerate(records, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows[::-1], to_arrow_schema(get_feed_schema(name))), path
    )


def write_feeds(feed_dir: Path, **feeds) -> str:
    """Write every feed to ``feed_dir`` as Parquet; omitted feeds are written empty."""
    for name in (*FEED_SCHEMAS, *SUPPLEMENTAL_FEED_SCHEMAS):
        write_feed(feed_dir / f"{name}.parquet", name, feeds.get(name, []))
    return str(feed_dir)


def write_tsv_feeds(feed_dir: Path, **feeds) -> str:
    """Write the given feeds as raw TSV source files."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    for name in FEED_SCHEMAS.keys() & feeds.keys():
        with open(
            feed_dir / FEED_FILES[name], "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file,
                FEED_SCHEMAS[name].names,
                extrasaction="ignore",
                delimiter="\t",
                lineterminator="\n",
                quoting=csv.QUOTE_NONNUMERIC,
            )
            writer.writeheader()
            writer.writerows(
                sorted(feeds[name], key=lambda record: record.get("line_no", 0))
            )
    return str(feed_dir)


def parse_tsv_sequentially(body: str) -> list[tuple]:
    """Parse the text after a TSV header into (record number, start line, is valid, first two fields)."""
    field_pattern = r'"(?:[^"]|"")*"(?=\t|\r?\n)|(?!")[^\t\n]*?(?=\t|\r?\n)'
    record_pattern = re.compile(
        rf"({field_pattern})(?:\t({field_pattern}))?(?:\t(?:{field_pattern}))*\r?\n"
    )
    rows, offset, line = [], 0, 2
    while offset < len(body):
        match = record_pattern.match(body, offset)
        end = match.end() if match else body.index("\n", offset) + 1
        raw_fields = match.groups("") if match else ("", "")
        values = [
            text[1:-1].replace('""', '"') if text[:1] == '"' else text
            for text in raw_fields
        ]
        if body[offset:end] not in ("\n", "\r\n"):
            rows.append(
                (len(rows) + 1, line, bool(match), *(value or None for value in values))
            )
        offset, line = end, line + body.count("\n", offset, end)
    return rows


# Synthetic edge-case values, chosen to stress parsing and cleaning.
NBSP = "\N{NO-BREAK SPACE}"
ALPHA = "\N{MATHEMATICAL ITALIC SMALL ALPHA}"
TEXTS = [
    "Gear pump",
    "gear GEAR valve",
    f"{ALPHA}-phase émulsion",
    "試作 pump",
    " padded ",
    "NA",
]
TEXTS += [
    "null",
    '3/4" pipe',
    '"quoted"',
    "tab\there",
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
]
TEXTS += ["a,b", "#1"]
NAMES = ["Ada", "ada", " Bo ", f"{NBSP}Cy\t", "Dé  Da", " ", ALPHA * 45, "NA"]
ORGANIZATIONS = [
    "Acme, Inc.",
    "ACME INC",
    " acme-inc ",
    "Ácme Inc",
    "...",
    ALPHA * 45,
    "Zed 2",
    None,
]
BAD_DATES = [
    "2019-02-30",
    "2019-06-00",
    "06/04/2019",
    "20190604",
    "2019-6-4",
    "0000-01-01",
]
BAD_DATES += ["2019-06-04 ", "2019-06-04\n", "2019-06-04T00", "+2019-06-04"]
EDGE_CASE_DATES = [
    "0001-01-01",
    "1582-10-10",
    "1975-12-31",
    "1976-01-01",
    "2026-01-01",
    "9999-12-31",
]
COUNTRIES = ["US"] * 25 + ["CN"] * 25 + ["JP", "DE", "NA", "us", "A very long land"]
COUNTRIES += [f"X{number}" for number in range(45)]


def generate_edge_case_feeds(seed: int, size: int = 300) -> dict[str, list[dict]]:
    """Generate random feeds with low-cardinality ids to force duplicates, conflicts and ties."""
    rng = random.Random(seed)
    patent_ids = [
        f"{prefix}{number}" for number in range(size // 3) for prefix in ("", "0", "D")
    ]
    location_ids = [f"L{number}" for number in range(len(COUNTRIES))]
    years = [1985, 2000, 2014, 2015, 2016, 2019, 2020, 2025]

    def sample_str(values):
        return rng.choice([None, ""]) if rng.random() < 0.08 else rng.choice(values)

    def sample_int(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def sample_skewed_id(prefix, count):
        return sample_str([f"{prefix}{int(count * rng.random() ** 3)}"])

    def sample_date():
        typical_date = f"{rng.choice(years)}-0{rng.randint(1, 2)}-15"
        return sample_str(
            rng.choices([[typical_date], BAD_DATES, EDGE_CASE_DATES], [8, 1, 1])[0]
        )

    def make_grant():
        patent_type = sample_str(["utility", "design"])
        num_claims = sample_int([1, 20, -5, 2**31 - 1])
        withdrawn = sample_int([0, 0, 0, 0, 1, 2])
        return grant(
            sample_str(patent_ids),
            sample_date(),
            sample_str(TEXTS),
            withdrawn,
            patent_type=patent_type,
            num_claims=num_claims,
        )

    def make_inventor():
        inventor_id = sample_skewed_id("i", size)
        names = (sample_str(NAMES), sample_str(NAMES))
        position = sample_int([0, 0, 1, 2])
        gender = sample_str(["F", "M", "f"])
        return inventor(
            sample_str(patent_ids),
            inventor_id,
            position,
            sample_str(location_ids),
            *names,
            gender_code=gender,
        )

    def make_assignee():
        names = sample_str(ORGANIZATIONS), sample_str(NAMES), sample_str(NAMES)
        record = assignee(
            sample_str(patent_ids),
            sample_skewed_id("c", 25),
            sample_int([0, 0, 1]),
            *names,
            sample_str(location_ids),
        )
        return {**record, "assignee_type": sample_int([2, 3])}

    def make_cpc():
        return cpc_classification(
            sample_str(patent_ids),
            sample_str("ABCDEFGGGHYZg"),
            sample_int([0, 0, 1, 2, -1]),
            cpc_class=sample_str(["G01", "all"]),
            cpc_subclass=sample_skewed_id("S", 20),
            cpc_group=sample_skewed_id("G", 200),
            cpc_type=sample_str(["inventional", "additional"]),
        )

    def make_location():
        return dict(
            location_id=sample_str(location_ids),
            disambig_city=sample_str([f"City {number}" for number in range(12)]),
            disambig_state=sample_str(["XA", "XB", None]),
            disambig_country=sample_str(COUNTRIES),
        )

    def make_raw_line():
        fields = [
            "7",
            '"a\tb"',
            '"say ""x"""',
            '""',
            "",
            'x"y',
            "2020-02-29",
            "12.00",
            "-0",
            "2.5",
        ]
        fields += ["99999999999", "+1"] + ['"open', '"a"b'][: rng.randint(0, 2)]
        return dict(
            raw_text="\t".join(rng.choices(fields, k=rng.choice([0, 1, 4, 8, 8, 9])))
        )

    def make_feed(count, make_record):
        line_numbers = rng.sample(range(2**32 - count, 2**32 + 9 * count), count)
        return [{"line_no": line_no, **make_record()} for line_no in line_numbers]

    updates = make_feed(size // 2, make_grant)
    return dict(
        patent_feed=make_feed(2 * size, make_grant),
        abstract_feed=make_feed(
            size,
            lambda: dict(
                patent_id=sample_str(patent_ids), patent_abstract=sample_str(TEXTS)
            ),
        ),
        application_feed=make_feed(
            2 * size,
            lambda: dict(patent_id=sample_str(patent_ids), filing_date=sample_date()),
        ),
        inventor_feed=make_feed(4 * size, make_inventor),
        assignee_feed=make_feed(4 * size, make_assignee),
        location_feed=make_feed(3 * len(location_ids), make_location),
        cpc_feed=make_feed(5 * size, make_cpc),
        patent_updates=updates + updates[::5],
        patent_lines=make_feed(size, make_raw_line),
        abstract_lines=make_feed(size, make_raw_line),
    )
