"""Readers and writers: declared schemas for every input table and the wide output sink."""

from districtlens.sources.readers import (
    read_table,
    scan_boundaries,
    scan_csv,
    scan_events,
    scan_named_table,
)
from districtlens.sources.schemas import SCHEMAS

__all__ = [
    "SCHEMAS",
    "read_table",
    "scan_boundaries",
    "scan_csv",
    "scan_events",
    "scan_named_table",
]
