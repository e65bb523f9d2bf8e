"""Small input tables built inside tests (all content is made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pqrforge import schemas

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def pdb_line(records="ATOM", serial=1, name="SI1", res="COR", chain="A", resnum="1",
             x=1.5, y=-2.25, z=3.125, occ=1.0, temp=0.0, element="Si") -> str:
    """A standard 78-character PDB atom line."""
    return "%-6s%5d %-4s %-3s %1s%4s    %8.3f%8.3f%8.3f%6.2f%6.2f          %2s" % (
        records, serial, name, res, chain, resnum, x, y, z, occ, temp, element)


def pdb_frame(spark, files: dict[str, list[str]], received_at=T0):
    rows = []
    for sid, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((sid, i, line, received_at))
    return spark.createDataFrame(rows, schemas.PDB_LINES)


def itp_frame(spark, files: dict[str, str], received_at=T0):
    rows = []
    for tid, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((tid, i, line, received_at))
    return spark.createDataFrame(rows, schemas.ITP_LINES)


def ff_frame(spark, tables: dict[str, list[str]]):
    rows = [(fid, i, line) for fid, lines in tables.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, schemas.FF_LINES)


def manifest_frame(spark, requests):
    """requests: (request_id, structure_id, topology_id, ff_id, submitted_at)."""
    rows = [(r[0], r[1], r[2], r[3], r[4], None, None) for r in requests]
    return spark.createDataFrame(rows, schemas.MANIFEST)


TOPOLOGY_SAMPLE = """[ atomtypes ]
; any comment is allowed here
T0 14 28.08 0.0 A 0.38 1.25
[ moleculetype ]
; Name nrexcl
DEMO 3
[ atoms ]
; atomnr atomtype resnr resname atomname chargegrp charge mass element
1 T0 1 COR SI1 1 1.1 28.08 ; Si.
2 T1 1 COR O1 2 -0.55 16.0 ; O
3 T0 1 COR SI2 3 1.1 28.08 ; Si
4 T1 1 COR O2 4 -0.55 16.0 ; O
; Total charge : 1.1
[ bonds ]
; ai aj typ cmt name
1 2 1 ; overwritten
[ pairs ]
1 4 1
[ angles ]
; ai aj ak typ cmt name
1 2 3 1 ; overwritten
[ dihedrals ]
; ai aj ak ah typ cmt name
1 2 3 4 3 ; overwritten
; impropers
2 1 3 4 4 ; discarded
"""
