"""Canonical values produced by cleaning and used by the master table and reports."""

# Final SARS-CoV-2 results.
POSITIVE = "sars-cov2 positive"
NEGATIVE = "sars-cov2 negative"
INCONCLUSIVE = "sars-cov2 inconclusive"
INVALID = "invalid sample"
NOT_TESTED = "sample not tested"

# Display order of results in reports, and the label for a specimen with no result.
RESULT_ORDER = (POSITIVE, INCONCLUSIVE, INVALID, NOT_TESTED, NEGATIVE)
UNRUN = "UNRUN"

# Assay names, keyed by the short name used at the lab bench.
ASSAYS = {
    "rtpcr": "2019-ncov rrt-pcr",
    "multiplex": "flu sc2 multiplex assay",
    "xpert": "xpert xpress sars-cov-2",
}

# The comment on a request form that was abandoned before a patient was entered.
ENTRY_ERROR = "entry error"

# Placeholder name for environmental samples, which have no patient.
WASTEWATER = "wastewater"

# Composite key that identifies a patient.
PATIENT_KEY = ("birth_date", "last_name", "first_name")
