"""Generate small source tables of edge-case values. All people, IDs and text are synthetic.

Values are sampled from small pools to force collisions on nulls, IDs, swapped names and dates.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from speclink.sources import schemas
from speclink.sources.schemas import Source

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BLANKS = [None, None, "", " \t", "NA", "null", "/  /", " /  / "]
TEXTS = [
    *BLANKS,
    "Plain",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf\r",
    "\nedge\n",
    "back\\slash",
]
TEXTS += [
    "ÉÑ Жук 😀",
    "007",
    "#hash",
    "<a> & _x0041_",
    "bell\x07" + chr(0xFFFF),
    "x" * 5000,
]
NAMES = [
    *BLANKS,
    "Ames",
    "AMES ",
    "Amesby",
    "Bo",
    "Bo",
    "O'Ames",
    "O - Ames",
    "a   b",
    "-",
    "$^",
    "Chairman",
]
NAMES += [
    "StClair",
    "PT",
    "Verification",
    "Wastewater",
    "😀😀😀😀a",
    "😀😀😀😀b",
    "Ｚed",
    "Ames\n",
]
MRNS = [
    *BLANKS,
    "77",
    "0077",
    "xx77",
    "XXX-XX-0077",
    "MRN: 077",
    "mrn 77",
    "x77",
    "000",
    "Validation 7",
    "Unknown",
]
BIRTH_DATES = [
    None,
    None,
    date(1980, 1, 2),
    date(1980, 1, 2),
    date(2001, 1, 1),
    date(1900, 1, 1),
    date(987, 6, 5),
]
DATES = [None, *(date(2020, 9, day) for day in (2, 3, 4, 7, 8, 8, 9, 10, 10, 11, 12))]
DATES += [date(2020, 3, 3), date(2020, 3, 4), date(2020, 8, 25), date(2021, 9, 1)]
INVALID_DATES = [
    "2020-02-30",
    "9/8/20",
    "2020-9-8",
    "2020-09-08T10:00",
    "2020-09-08\n",
    "0000-01-01",
    "12020-09-08",
    "2020",
]
# The last timestamp falls in a daylight saving time gap in the test session's time zone.
TIMES = [
    None,
    datetime(2020, 9, 3, 23, 59, 59, 999999),
    datetime(2020, 9, 4),
    datetime(2020, 9, 10, 0, 0, 0, 500000),
]
TIMES += [datetime(2020, 9, 11, 8), datetime(2020, 3, 8, 2, 30)]
TIMESTAMP_STRINGS = [
    *(str(time)[:19] for time in TIMES if time),
    "[not completed]",
    "2020-09-10 25:00:00",
    "2020-09-10",
]
SEPARATORS = [", ", ", ", ", ", ",", ",  ", ", , "]
RESULTS = [
    *BLANKS,
    "Detected",
    "*Detected*",
    "Not Detected",
    "Negative",
    "NEGATIVE ",
    "**Positive**",
    "Positive",
]
RESULTS += [
    "Invalid",
    "Not Tested",
    "Inconclusive",
    "***",
    "---",
    "0",
    "Presumptive Positive",
    "negative, negative",
]
RESULTS += [
    "presumptive positive 2019-nCoV",
    "Detected\n",
    "Pending",
    "Rerun",
    "Date_Received",
    "a.b `c`",
]
ANALYTES = [
    None,
    "SARS-CoV-2",
    "SARS-CoV-2",
    "SARS-CoV-2",
    "2019-nCoV rRT-PCR",
    "Influenza Virus A",
    "RNase P",
]
ANALYTES += [
    "Influenza Virus B",
    "2019-nCoV RNase P",
    "RNase P 2",
    "2019-nCoV",
    "3M",
    "Lims Id",
]
ANALYTES += ["2019-nCoV rRT-PCR " * 2]
SUFFIXES = [
    "",
    "",
    "",
    "",
    "A",
    "a",
    "AA",
    "B",
    "AB",
    "ba",
    "C",
    "AAAA",
    "D",
    "AD",
    "R",
    "-QC",
    "A1",
    "\n",
    "-A",
]
ASSAYS = [
    None,
    "2019-nCoV rRT-PCR",
    "Flu SC2 Multiplex Assay",
    "Xpert Xpress SARS-CoV-2",
    "Other",
]
STATUSES = [
    None,
    "Released",
    "RELEASED",
    "In Process",
    "ReceivedInLab",
    "InTransit",
    "Incomplete",
]
STATUSES += ["Unreleased released", "InProcess", "unrun", "\nInTransit"]
SITES = [None, "North", "North", "South, Inc.", "Ésk"]
SPECIMEN_IDS = [*range(1, 260), -5, 2**63 - 1]


def to_arrow_table(source: Source, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the source's schema, filling omitted columns with null."""
    unknown_columns = {name for row in rows for name in row} - set(source.columns)
    assert not unknown_columns, unknown_columns
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in source.columns.items()}
        ),
    )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source except the reference tables. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice
    people = [
        (choice(NAMES), choice(NAMES), choice(MRNS), choice(BIRTH_DATES), choice(DATES))
        for _ in range(70)
    ]

    def make_person() -> tuple:
        last, first, mrn, dob, day = (
            value if rng.random() < 0.85 else choice(pool)
            for value, pool in zip(
                choice(people), (NAMES, NAMES, MRNS, BIRTH_DATES, DATES)
            )
        )
        return (
            (first, last, mrn, dob, day)
            if rng.random() < 0.15
            else (last, first, mrn, dob, day)
        )

    def make_date_string(day: date | None) -> str | None:
        return (
            day.isoformat() + choice(["", " ", " 10:00:00", " late\nat night"])
            if day
            else choice(BLANKS + INVALID_DATES)
        )

    def make_record_id(*templates: str) -> str | None:
        malformed_ids = [*BLANKS, "WY", "WY1b", "WY" + "9" * 20, "+12", "WY7\n"]
        return (
            choice(templates).format(rng.randrange(150))
            if rng.random() < 0.9
            else choice(malformed_ids)
        )

    def make_specimen_fields() -> dict:
        last, first, mrn, dob, day = make_person()
        return {
            **dict(
                last_name=last,
                first_name=first,
                mrn=mrn,
                birth_date=make_date_string(dob),
                date_collected=make_date_string(day),
            ),
            **dict(
                date_received=make_date_string(choice(DATES)),
                date_approved=make_date_string(choice([None, None, None, *DATES])),
            ),
            **dict(
                test_name=choice(ASSAYS),
                status=choice(STATUSES),
                county=choice([None, "Elk", "Out of State"]),
            ),
            **dict(
                submitter_name=choice(SITES),
                lims_submitter_id=choice([None, "S1", "s1", "S2"]),
            ),
            **{
                name: choice(TEXTS)
                for name in ("sex", "city", "specimen_source", "result_comment")
            },
        }

    lab_results = [
        {},
        {"outbreak_code": "only this"},
        {"mrn": " /  /\t"},
        {"birth_date": "unknown"},
    ]
    for lims_id in [*SPECIMEN_IDS, None, None]:
        base_fields = make_specimen_fields()
        for _ in range(rng.randint(1, 9)):
            subsample_id = (
                f"{lims_id}{choice(SUFFIXES)}"
                if rng.random() < 0.9
                else choice([None, "A", "1A", "0"])
            )
            measurement = dict(
                lims_subsample_id=subsample_id,
                analyte_name=choice(ANALYTES),
                test_result=choice(RESULTS),
            )
            lab_results.append(
                {
                    "lims_id": lims_id,
                    **measurement,
                    **(base_fields if rng.random() < 0.8 else make_specimen_fields()),
                }
            )

    requests = [{}, {"survey_identifier": "only this"}, {"zip": "empty"}]
    orders = [{}, {"name": "\t"}, {"name": "\n"}]
    for _ in range(220):
        last, first, mrn, dob, day = make_person()
        timestamp = choice(TIMESTAMP_STRINGS)
        request = {
            **{
                name: choice(TEXTS)
                for name, dtype in schemas.REQUESTS.columns.items()
                if dtype == "string"
            },
            **{
                name: choice([None, True, False])
                for name, dtype in schemas.REQUESTS.columns.items()
                if dtype == "boolean"
            },
            **{
                name: choice([None, 1, 2, 24, 99])
                for name in ("gender", "county", "state")
            },
            **dict(
                last_name=last,
                first_name=first,
                mrn=mrn,
                date_birth=dob,
                date_collected=day,
            ),
            **dict(
                record_id=make_record_id("WY{}", "WY{}", " wy{}\t", "WMCI{}", "{}"),
                covid19_timestamp=timestamp,
            ),
            "submitter": choice(SITES),
        }
        requests += [request] * choice([1, 1, 1, 2])

        matches_request = rng.random() < 0.4
        last, first, mrn, dob, day = (
            (last, first, mrn, dob, day) if matches_request else make_person()
        )
        answers = {True: "YES", False: "no\n", None: "Unknown"}
        order = {
            **{name: answers[request[name]] for name in schemas.SHARED_QUESTIONS},
            **dict(
                submitter=request["submitter"],
                preexist=request["preexist"],
                order_note=choice(TEXTS),
            ),
            **dict(
                mrn=mrn,
                dob=dob,
                date_collected=day,
                date_approved=choice([None, None, date(2020, 9, 9)]),
            ),
            **dict(
                status=choice(STATUSES),
                lwp_timestamp=choice(TIMES),
                lims_id=choice([None, choice(SPECIMEN_IDS), 999]),
            ),
            "name": choice(SEPARATORS).join(
                name for name in (last, first) if name is not None
            ),
            "record_id": (
                request["record_id"]
                and request["record_id"].replace("WY", "OIDWY500000")
                if matches_request
                else make_record_id("OIDWY3{}", "oidwy500000{}", "{}")
            ),
        }
        orders += [
            order,
            *choice(
                [
                    [],
                    [],
                    [order],
                    [
                        {
                            **order,
                            "status": choice(STATUSES),
                            "lwp_timestamp": choice(TIMES),
                        }
                    ],
                ]
            ),
        ]

    cancellations = [
        {
            "record_id": make_record_id("WY{}", "wy{}"),
            "status_comment": choice([*BLANKS, "C", "c ", "SE", "se", "D", "C!"]),
        }
        for _ in range(70)
    ]
    bench_counts = [
        {
            "assay": choice(["rtpcr", " XPERT", "multiplex", "other", ""]),
            "run_date": make_date_string(choice(DATES)),
            "samples": choice(
                ["12", " 3\t", "0", "12?", "999999999", "1234567890", "-1", None]
            ),
        }
        for _ in range(80)
    ]
    lookups = [
        {
            "lims_id": choice(SPECIMEN_IDS),
            "record_id": make_record_id("wy{} ", "500000{}", "{}"),
        }
        for _ in range(15)
    ]
    id_ranges = [(10, 12), (11, 60), (90, 80), (100, None), (240, 2**40), (-(2**63), 0)]
    lookups += [{"lims_id_from": low, "lims_id_to": high} for low, high in id_ranges]

    rng.shuffle(lab_results)
    for rows, key in (
        (lab_results, "row_no"),
        (cancellations, "row_no"),
        (lookups, "lookup_id"),
    ):
        for position, row in enumerate(rows, start=1):
            row[key] = -3 * position
    return {
        schemas.LAB_RESULTS.name: lab_results,
        schemas.REQUESTS.name: requests,
        schemas.PORTAL_ORDERS.name: orders,
        schemas.CANCELLATIONS.name: cancellations,
        schemas.BENCH_COUNTS.name: bench_counts,
        schemas.LOOKUPS.name: lookups,
    }


def write_sources(
    output_dir: Path,
    sample_dir: str,
    rows_by_source: dict[str, list[dict]],
    with_sample: bool = False,
) -> str:
    """Write all sources as Parquet, optionally prepending the sample data. Reference tables always include it."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, source in schemas.SOURCES.items():
        table = to_arrow_table(source, rows_by_source.get(name, []))
        if with_sample or source in schemas.CODE_BOOKS:
            table = pa.concat_tables(
                [
                    pq.read_table(f"{sample_dir}/{name}.parquet").cast(table.schema),
                    table,
                ]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
