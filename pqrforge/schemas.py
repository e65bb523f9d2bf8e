"""Explicit schemas of the input tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"STRING": T.StringType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
          "TIMESTAMP": T.TimestampType(), "BOOLEAN": T.BooleanType(), "DATE": T.DateType()}


def _schema(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw inputs: text files stored one row per line, and the request log.
PDB_LINES = _schema("structure_id STRING, line_no BIGINT, line STRING, received_at TIMESTAMP")
ITP_LINES = _schema("topology_id STRING, line_no BIGINT, line STRING, received_at TIMESTAMP")
FF_LINES = _schema("ff_id STRING, line_no BIGINT, line STRING")
MANIFEST = _schema(
    "request_id BIGINT, structure_id STRING, topology_id STRING, ff_id STRING, "
    "submitted_at TIMESTAMP, run_label STRING, note STRING")

RAW_TABLES = {
    "pdb_lines": PDB_LINES,
    "itp_lines": ITP_LINES,
    "ff_lines": FF_LINES,
    "manifest": MANIFEST,
}

# Parsed tables.
ATOM_FIELDS = (
    "records STRING, atom_id BIGINT, atom_name STRING, residue_name STRING, "
    "residue_number STRING, x DOUBLE, y DOUBLE, z DOUBLE, occupancy DOUBLE, "
    "temperature DOUBLE, atom_symbol STRING")
ATOMS = _schema("structure_id STRING, atom_idx BIGINT, " + ATOM_FIELDS)
ATOMS_WITH_TIME = _schema("structure_id STRING, atom_idx BIGINT, " + ATOM_FIELDS
                          + ", received_at TIMESTAMP")
ISSUES = _schema("source_id STRING, line_no BIGINT, code STRING, detail STRING")
INPUT_ISSUES = _schema(
    "source_kind STRING, source_id STRING, line_no BIGINT, code STRING, detail STRING")
PQR = _schema(
    "structure_id STRING, out_idx BIGINT, records STRING, atom_id BIGINT, atom_name STRING, "
    "residue_name STRING, chain_id STRING, residue_number STRING, x DOUBLE, y DOUBLE, "
    "z DOUBLE, charge DOUBLE, radius DOUBLE")
