"""Schema definitions for all input tables."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Source:
    """An input table definition: its columns, their Spark types, and the strings treated as null.

    ``dates_as_text`` maps string columns that hold dates or timestamps to the type of their well-formed values.
    """

    name: str
    columns: dict[str, str]
    null_tokens: tuple[str, ...] = ()
    dates_as_text: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def content_columns(self) -> list[str]:
        """All columns except ``row_no``. A row is considered empty if none of them has a value."""
        return [name for name in self.columns if name != "row_no"]


# Checkbox fields on the request form.
SYMPTOMS = (
    "symptoms___fever_measured",
    "symptoms___fever_subjective",
    "symptoms___cough",
    "symptoms___shortness_of_breath",
    "symptoms___muscle_aches",
    "symptoms___sore_throat",
    "symptoms___runny_nose",
    "symptoms___nausea_vomiting",
    "symptoms___headache",
    "symptoms___abdominal_pain",
    "symptoms___diarrhea",
    "symptoms___asymptomatic",
    "symptoms___other",
)
CLINICAL_FINDINGS = (
    "clinical___pneumonia",
    "clinical___acute_respiratory_distress_syndrome",
    "clinical___abnormal_xray",
    "clinical___hospitalized",
    "clinical___mechanical_ventilation",
    "clinical___ecmo",
    "clinical___none_of_above",
)

# Yes/no questions shared by the request form and the portal.
SHARED_QUESTIONS = (
    "dead",
    "rapidtest",
    "healthcare_work",
    "closecontact",
    "caretaker",
    "epirequest",
)

# The lab system exports dates as strings.
LAB_DATES = ("date_collected", "date_received", "date_approved", "birth_date")

LAB_RESULTS = Source(
    "lab_results",
    {
        "row_no": "bigint",
        "lims_id": "bigint",
        "lims_subsample_id": "string",
        "analyte_name": "string",
        "test_result": "string",
        "test_name": "string",
        "status": "string",
        "date_collected": "string",
        "date_received": "string",
        "date_approved": "string",
        "mrn": "string",
        "last_name": "string",
        "first_name": "string",
        "birth_date": "string",
        "sex": "string",
        "county": "string",
        "city": "string",
        "specimen_source": "string",
        "submitter_name": "string",
        "lims_submitter_id": "string",
        "result_comment": "string",
        "outbreak_code": "string",
    },
    null_tokens=("/  /",),
    dates_as_text=dict.fromkeys(LAB_DATES, "timestamp_ntz"),
)

REQUESTS = Source(
    "test_requests",
    {
        "record_id": "string",
        "covid19_timestamp": "string",
        "last_name": "string",
        "first_name": "string",
        "mrn": "string",
        "date_birth": "date",
        "gender": "bigint",
        "street_address": "string",
        "city": "string",
        "county": "bigint",
        "state": "bigint",
        "zip": "string",
        "date_collected": "date",
        "orderer": "string",
        "submitter": "string",
        "submitter_phone": "string",
        "date_onset": "date",
        **dict.fromkeys(SYMPTOMS, "boolean"),
        "other_sx": "string",
        **dict.fromkeys(CLINICAL_FINDINGS, "boolean"),
        "other_etiology": "boolean",
        "illness_etiology": "string",
        "travel": "boolean",
        "travel_hx": "string",
        "healthsymp": "boolean",
        "preexist": "string",
        **dict.fromkeys(SHARED_QUESTIONS, "boolean"),
        "survey_identifier": "string",
    },
    null_tokens=("NA", "null", "empty", "[not completed]"),
    dates_as_text={"covid19_timestamp": "timestamp_ntz"},
)

PORTAL_ORDERS = Source(
    "portal_orders",
    {
        "record_id": "string",
        "lims_id": "bigint",
        "name": "string",
        "dob": "date",
        "mrn": "string",
        "status": "string",
        "lwp_timestamp": "timestamp_ntz",
        "date_collected": "date",
        "date_received": "date",
        "date_approved": "date",
        "submitter": "string",
        "preexist": "string",
        **dict.fromkeys(SHARED_QUESTIONS, "string"),
        "order_note": "string",
    },
)

CANCELLATIONS = Source(
    "cancellations",
    {"row_no": "bigint", "record_id": "string", "status_comment": "string"},
    null_tokens=("NA",),
)

BENCH_COUNTS = Source(
    "bench_counts",
    {
        "worksheet": "string",
        "assay": "string",
        "run_date": "string",
        "samples": "string",
        "positives": "string",
    },
    dates_as_text={"run_date": "date"},
)

LOOKUPS = Source(
    "lookups",
    {
        "lookup_id": "bigint",
        "lims_id": "bigint",
        "record_id": "string",
        "lims_id_from": "bigint",
        "lims_id_to": "bigint",
    },
)

CODE_LABELS = Source(
    "code_labels", {"code_list": "string", "code": "bigint", "label": "string"}
)

COLUMN_MAPS = Source(
    "column_maps", {"map_name": "string", "names_raw": "string", "names_tidy": "string"}
)

WORKBOOK_COLUMNS = Source(
    "workbook_columns",
    {
        "source": "string",
        "column_no": "bigint",
        "names_raw": "string",
        "names_tidy": "string",
        "cell_type": "string",
    },
)

# Small reference tables with metadata about the other sources.
CODE_BOOKS = (CODE_LABELS, COLUMN_MAPS, WORKBOOK_COLUMNS)

SOURCES = {
    source.name: source
    for source in (
        LAB_RESULTS,
        REQUESTS,
        PORTAL_ORDERS,
        CANCELLATIONS,
        BENCH_COUNTS,
        LOOKUPS,
        *CODE_BOOKS,
    )
}
