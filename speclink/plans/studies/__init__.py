"""Analyses beyond the routine reports: patient and submitter studies, and linkage and result models."""
