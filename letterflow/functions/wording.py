"""State-specific coverage wording for denial letters.

A wording template is a sequence of parts:

* a plain ``str`` is printed as is;
* ``Field(name)`` prints a column's value, NULL printed as empty;
* ``Optional(prefix, name)`` prints prefix + value only when the value is not NULL.

``state_wording`` picks the template whose state code equals the row's state
and falls back to a default template for any other or missing state.  The
result is a single ``CASE`` expression, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence, Union

from pyspark.sql import Column
from pyspark.sql import functions as F

from letterflow.functions.text import as_text, concat_blank_nulls, optional_clause


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Optional:
    prefix: str
    name: str


Part = Union[str, Field, Optional]
Template = Sequence[Part]


def render_parts(parts: Template, column: Callable[[str], Column] = F.col) -> Column:
    """Build the text of one template as a never-NULL string column."""
    cols = []
    for part in parts:
        if isinstance(part, str):
            cols.append(F.lit(part))
        elif isinstance(part, Field):
            cols.append(as_text(column(part.name)))
        elif isinstance(part, Optional):
            cols.append(optional_clause(part.prefix, column(part.name)))
        else:
            raise TypeError(f"unknown template part {part!r}")
    return concat_blank_nulls(*cols)


# Coverage sentences printed in denial letters.  These texts are part of the
# letters' wording and must stay exactly as written, including the missing '$'
# before the Texas per-accident limit and the fallback's bare amounts.
CA_WORDING: Template = (
    "Bodily injury liability of $", Field("BI_PerPerson"),
    " per person / $", Field("BI_PerAccident"),
    " per accident, property damage liability of $", Field("PD_Limit"),
    Optional(", comprehensive deductible $", "COMP_Ded"),
    Optional(", collision deductible $", "COLL_Ded"),
)
TX_WORDING: Template = (
    "Liability coverage of $", Field("BI_PerPerson"),
    "/", Field("BI_PerAccident"),
    ", property damage $", Field("PD_Limit"),
    Optional(", collision deductible $", "COLL_Ded"),
)
FALLBACK_WORDING: Template = (
    "Coverage limits: BI ", Field("BI_PerPerson"),
    "/", Field("BI_PerAccident"),
    ", PD ", Field("PD_Limit"),
)
STATE_WORDINGS: dict[str, Template] = {"CA": CA_WORDING, "TX": TX_WORDING}

# The reason printed on every denial unless the caller supplies another.
DEFAULT_DENIAL_REASON = "Denial due to policy terms and coverage limitations."


def state_wording(state: Column,
                  wordings: dict[str, Template] | None = None,
                  fallback: Template = FALLBACK_WORDING,
                  column: Callable[[str], Column] = F.col) -> Column:
    """CASE over the state code choosing a wording; never NULL.

    ``state`` is compared with each key by plain equality, so the caller decides
    the collation (pass a lower-cased state and lower-case keys for a lenient
    comparison)."""
    wordings = STATE_WORDINGS if wordings is None else wordings
    expr = None
    for code, parts in wordings.items():
        cond = state == F.lit(code)
        expr = F.when(cond, render_parts(parts, column)) if expr is None \
            else expr.when(cond, render_parts(parts, column))
    fb = render_parts(fallback, column)
    return fb if expr is None else expr.otherwise(fb)


def template_name(state: Column, wordings: dict[str, Template] | None = None,
                  other: str = "other") -> Column:
    """Which wording a state selects: its code, or ``other`` for the fallback."""
    wordings = STATE_WORDINGS if wordings is None else wordings
    expr = None
    for code in wordings:
        cond = state == F.lit(code)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


