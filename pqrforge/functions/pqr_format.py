"""Fixed-width rendering of PQR lines with C ``printf`` rounding.

Java's formatter rounds the shortest decimal form of a double half-up, while C
and Python round the exact binary value half to even (``0.00015`` is stored a
little below the tie, so it prints as ``0.0001``).  ``fixed`` first rounds
the exact value to the requested number of digits, correcting the product
``x * 10^d`` with its exact rounding error (Dekker's two-product), and only
then formats a number that already has that many digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Dekker's splitting constant for doubles: 2^27 + 1.
_SPLITTER = 134217729.0

#: The PQR atom line: atom_id, atom_name, residue_name, chain_id,
#: residue_number, x, y, z, charge, radius.
PQR_LINE_FORMAT = "ATOM  %5d %-4s %-3s %1s %5s %8.3f%8.3f%8.3f %7.4f %6.4f"


def round_half_even_exact(x: Column, digits: int) -> Column:
    """``x`` rounded half to even at ``digits`` decimals of its binary value."""
    m = float(10 ** digits)
    p = x * F.lit(m)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * F.lit(m) - p) + (x - hi) * F.lit(m)
    nearest = F.rint(p)
    tie = F.abs(p - nearest) == F.lit(0.5)
    nudged = F.when(tie, p + F.signum(err) * F.lit(0.25)).otherwise(p)
    return F.rint(nudged) / F.lit(m)


def _missing(width: int) -> Column:
    return F.lit("nan".rjust(width))


def _rounded(x: Column, width: int, digits: int) -> Column:
    text = F.format_string(f"%{width}.{digits}f", x)
    return F.when(x.isNull() | F.isnan(x), _missing(width)).otherwise(text)


def fixed(x: Column, width: int, digits: int) -> Column:
    """``%{width}.{digits}f`` of ``x``; NULL and NaN print as ``nan``."""
    return _rounded(round_half_even_exact(x, digits), width, digits)


def integer(x: Column, width: int) -> Column:
    return F.when(x.isNull(), _missing(width)).otherwise(F.format_string(f"%{width}d", x))


def text(x: Column, width: int, left: bool) -> Column:
    """``x`` padded to ``width``; NULL prints as blanks, like an empty text."""
    return F.format_string(f"%-{width}s" if left else f"%{width}s", F.coalesce(x, F.lit("")))


#: The decimals of a PQR line's numbers.
PQR_DIGITS = {"x": 3, "y": 3, "z": 3, "charge": 4, "radius": 4}


def pqr_line(atom_id: Column, atom_name: Column, residue_name: Column, chain_id: Column,
             residue_number: Column, x: Column, y: Column, z: Column, charge: Column,
             radius: Column) -> Column:
    """One PQR atom line; wide values widen the line and nothing is cut."""
    numbers = [round_half_even_exact(value, digits) for value, digits in zip((x, y, z, charge, radius), PQR_DIGITS.values())]
    return rounded_pqr_line(atom_id, atom_name, residue_name, chain_id, residue_number, *numbers)


def rounded_pqr_line(atom_id: Column, atom_name: Column, residue_name: Column, chain_id: Column,
                     residue_number: Column, x: Column, y: Column, z: Column, charge: Column,
                     radius: Column) -> Column:
    """``pqr_line`` of numbers that are rounded to ``PQR_DIGITS`` already."""
    numbers = (x, y, z, charge, radius)
    complete = atom_id.isNotNull()
    for value in numbers:
        complete = complete & value.isNotNull() & ~F.isnan(value)
    # Nearly all lines are complete, and those take a single call of the formatter.
    at_once = F.format_string(
        PQR_LINE_FORMAT, atom_id, *[F.coalesce(c, F.lit("")) for c in (atom_name, residue_name, chain_id, residue_number)],
        *numbers)
    return F.when(complete, at_once).otherwise(F.concat(
        F.lit("ATOM  "), integer(atom_id, 5), F.lit(" "),
        text(atom_name, 4, True), F.lit(" "),
        text(residue_name, 3, True), F.lit(" "),
        text(chain_id, 1, False), F.lit(" "),
        text(residue_number, 5, False), F.lit(" "),
        _rounded(x, 8, 3), _rounded(y, 8, 3), _rounded(z, 8, 3), F.lit(" "),
        _rounded(charge, 7, 4), F.lit(" "),
        _rounded(radius, 6, 4),
    ))
