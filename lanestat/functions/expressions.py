"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanestat.config import RUN_DIR_PATTERN

INTEGER_TEXT = r"^-?[0-9]+$"


def json_values(text: str) -> str:
    """SQL for all JSON values that stand in a text, as an array of variants.

    The parser stops after the first value, so the text is read as the content
    of an array: anything invalid behind the first value makes it null.
    """
    return f"try_variant_get(try_parse_json(concat('[', {text}, ']')), '$', 'array<variant>')"


def json_object(values: str, text: str) -> str:
    """SQL for the object of a text that is exactly one JSON object, else null."""
    return f"CASE WHEN size({values}) = 1 AND {text} RLIKE '^\\\\s*[{{]' THEN {values}[0] END"


def text_leaf(v: str) -> str:
    """SQL for a JSON leaf held as a variant, as text (JSON null gives null)."""
    return f"cast({v} as string)"


def int_leaf(v: str) -> str:
    """SQL for a JSON leaf as a bigint.

    An integer number or integer-valued text such as "7" converts; anything
    else (text like "n/a", a fraction, a boolean, an object) gives null.
    """
    return (f"CASE WHEN cast({v} as string) RLIKE '{INTEGER_TEXT}' "
            f"THEN try_cast(cast({v} as string) as bigint) END")


def bool_leaf(v: str) -> str:
    """SQL for a JSON leaf that must be a JSON boolean; anything else is null."""
    return (f"CASE WHEN {v} IS NOT NULL AND schema_of_variant({v}) = 'BOOLEAN' "
            f"THEN cast({v} as boolean) END")


def patch_of(version: Column) -> Column:
    """'16.10.670.8473' -> '16.10'; a version with fewer than two dots stays
    whole; a missing version gives '0.0'."""
    return F.coalesce(F.substring_index(version, ".", 2), F.lit("0.0"))


def _int_part(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def _after_first_dot(patch: Column) -> Column:
    return F.when(F.instr(patch, ".") > 0,
                  F.substring(patch, F.instr(patch, ".") + 1, 1 << 30))


def patch_major(patch: Column) -> Column:
    """Integer before the first dot; null unless both parts are integers."""
    major = _int_part(F.substring_index(patch, ".", 1))
    minor = _int_part(_after_first_dot(patch))
    return F.when(minor.isNotNull(), major)


def patch_minor(patch: Column) -> Column:
    """Integer after the first dot; null unless both parts are integers."""
    major = _int_part(F.substring_index(patch, ".", 1))
    minor = _int_part(_after_first_dot(patch))
    return F.when(major.isNotNull(), minor)


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs (floor)."""
    return ((a - a % b) / b).cast("long")


def half_up(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half up to ``places`` decimals, on the exact ratio.

    Integer arithmetic keeps ties exact, so 1/16 gives 0.063 and 107/40
    gives 2.68, whatever the binary value of the quotient.  Counts are
    non-negative; a zero or null denominator gives null.
    """
    scale = 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    q = int_div(n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """(kills + assists) / max(deaths, 1) as a double."""
    return (kills + assists).cast("double") / F.greatest(deaths, F.lit(1)).cast("double")


def is_run_dir(run_dir: Column) -> Column:
    """True when a folder name has the run-date shape yyyy-mm-dd."""
    return F.coalesce(run_dir.rlike(RUN_DIR_PATTERN), F.lit(False))
