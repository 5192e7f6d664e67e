"""Fill ``{Name}`` placeholders of text templates from row values.

A template is tokenised once into an array of pieces: placeholders ``{Name}``,
runs of text without ``{``, and lone ``{`` characters.  Joining the pieces gives
the template back exactly.  Filling maps each placeholder piece that names a
known column to that column's value (NULL printed as empty) and keeps every
other piece, then joins the array.  Because every piece is looked at once,
text that came from a value is never scanned again, so values containing
braces or ``$`` come through unchanged.

Tokenising happens on the (small) template table before it is joined to the
rows; the per-row work is one ``transform`` + ``array_join``, all JVM-side.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from letterflow.functions.text import as_text

# A placeholder name is one or more letters, digits or underscores.
NAME = r"[\p{L}\p{Nd}_]+"
PLACEHOLDER = r"\{(" + NAME + r")\}"
TOKEN = r"(\{" + NAME + r"\}|[^{]+|\{)"


def tokenize(template: Column) -> Column:
    """Split a template into pieces whose concatenation is the template."""
    return F.regexp_extract_all(template, F.lit(TOKEN), 1)


def placeholders(template: Column) -> Column:
    """Array of the placeholder names in a template, in order, repeats kept."""
    return F.regexp_extract_all(template, F.lit(PLACEHOLDER), 1)


def fill(tokens: Column, names: Sequence[str], values: Mapping[str, Column] | None = None) -> Column:
    """Fill tokenised templates from the row's columns ``names``, or from
    ``values`` where that has an expression for a name.

    Placeholders naming no column in ``names`` stay as written.  NULL tokens
    (no template) give NULL."""
    def piece(tok: Column) -> Column:
        expr = None
        for name in names:
            cond = tok == F.lit("{" + name + "}")
            value = F.coalesce(as_text((values or {}).get(name, F.col(name))), F.lit(""))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return tok if expr is None else expr.otherwise(tok)

    return F.array_join(F.transform(tokens, piece), "")
