"""Column expressions for reading numbers and markers out of program output lines.

Every helper returns a Spark ``Column`` built from built-in functions, so the work
stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as Fortran prints it: optional sign, digits with or without a leading
# zero (-.62E+01), optional exponent with E or D.
NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?"

# The energy line that closes an ionic step in stdout: "   1 F= -.26E+02 E0= -.26E+02  d E =..."
ENERGY_LINE = rf"^([-+]?\d+)\s+F=\s*({NUM})\s+E0=\s*({NUM})"

# The exit message written when the program stops; text may follow it.
EXIT_LINE = r"VASP exited with code\s+([-+]?\d+)"

# The same two patterns for per-line code in Python tasks.
ENERGY_RE = re.compile(ENERGY_LINE)
EXIT_RE = re.compile(EXIT_LINE)

# A line of exactly three numbers (a force or an echoed position row).
THREE_NUMBERS = rf"^{NUM}\s+{NUM}\s+{NUM}$"

# A line holding only numbers.
ONLY_NUMBERS = rf"^{NUM}(?:\s+{NUM})*$"

# A horizontal rule of dashes, as around the OUTCAR position table.
RULE = r"^-{5,}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove white space of any kind from both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def _finite(x: Column) -> Column:
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("double")).otherwise(x)


def _fortran_double(c: str | Column) -> Column:
    return F.translate(F.trim(col(c)), "dD", "EE").try_cast("double")


def to_double(c: str | Column) -> Column:
    """Parse a Fortran-style number; anything unreadable, NaN or infinite becomes NULL."""
    return _finite(_fortran_double(c))


def doubles(strings: Column) -> Column:
    """:func:`to_double` of every element. Spark doesn't share repeated expressions inside a
    lambda, so the numbers are parsed first and tested after."""
    return F.transform(F.transform(strings, _fortran_double), _finite)


def to_int(c: str | Column) -> Column:
    return F.trim(col(c)).try_cast("int")


def extract(c: str | Column, pattern: str, group: int = 1) -> Column:
    """regexp_extract that yields NULL instead of '' when the pattern does not match."""
    v = F.regexp_extract(col(c), pattern, group)
    return F.when(col(c).rlike(pattern), v)


def extract_double(c: str | Column, pattern: str, group: int = 1) -> Column:
    return to_double(extract(c, pattern, group))


def extract_int(c: str | Column, pattern: str, group: int = 1) -> Column:
    return to_int(extract(c, pattern, group))


def numbers(c: str | Column) -> Column:
    """All numbers of a whitespace-separated numeric line, as array<double>."""
    return doubles(F.split(F.trim(col(c)), r"\s+"))


def numbers_after(c: str | Column, marker: str) -> Column:
    """All numbers that follow the first occurrence of ``marker`` in the line."""
    tail = F.substring_index(col(c), marker, -1)
    return doubles(F.regexp_extract_all(tail, F.lit(f"({NUM})"), 1))


def starts_with_trimmed(c: str | Column, prefix: str) -> Column:
    return F.ltrim(col(c)).startswith(prefix)


def is_banner(c: str | Column) -> Column:
    """Program start banner: the trimmed line begins with 'vasp.'."""
    return F.trim(col(c)).startswith("vasp.")


def is_energy_line(c: str | Column) -> Column:
    return F.trim(col(c)).rlike(ENERGY_LINE)


def truthy(c: str | Column) -> Column:
    """INCAR-style boolean: .TRUE., T, TRUE, true (dots optional, any case)."""
    v = F.upper(F.regexp_replace(F.trim(col(c)), r"\.", ""))
    return v.isin("T", "TRUE")
