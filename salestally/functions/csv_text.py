"""CSV tokenising as Spark SQL expressions.

Store files arrive as one table row per physical line. These expressions
turn a line, or a record made of several lines, into cells without a
Python UDF: quotes are counted with string functions and cells are cut
with one Java regular expression, so the work stays inside whole-stage
code generation.

Each rule is written once as SQL text over a column expression (the
``*_sql`` functions); the Column helpers wrap that text with
``F.expr``, which builds the whole expression in one call to the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# One cell, preceded by its delimiter: either a quoted field (quotes
# doubled inside, anything after the closing quote kept) or a run of
# non-comma characters. Possessive quantifiers keep long notes from
# exhausting the regex engine's stack.
CELL_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def strip_line_end_sql(line: str, first_line: str | None = None) -> str:
    """Drop a carriage return at the end, and a byte-order mark when ``first_line``."""
    text = (f"(CASE WHEN endswith({line}, '\\r') "
            f"THEN substr({line}, 1, length({line}) - 1) ELSE {line} END)")
    if first_line is None:
        return text
    return (f"(CASE WHEN ({first_line}) AND startswith({text}, '{BYTE_ORDER_MARK}') "
            f"THEN substr({text}, 2) ELSE {text} END)")


# Quote state across a line break, as a CSV reader sees it: a quote opens
# a quoted field only at the start of a cell; inside one, a doubled quote is
# text and a single quote closes it; any other quote is an ordinary
# character. "Outside" means the line starts a new record.
_INSIDE_RUN = r'(?:[^"]++|"")*+'
_ANY_CELL = rf'(?:"{_INSIDE_RUN}"[^,]*+|[^,"][^,]*+|)'
OPENS_FROM_OUTSIDE = rf'^(?:{_ANY_CELL},)*+"{_INSIDE_RUN}$'
STAYS_INSIDE = rf'^{_INSIDE_RUN}$'
REOPENS_FROM_INSIDE = rf'^{_INSIDE_RUN}"[^,]*+(?:,{_ANY_CELL})*+,"{_INSIDE_RUN}$'


def ends_inside_sql(text: str, starts_inside: bool) -> str:
    """Whether the line ends inside an open quoted field, given where it starts."""
    if not starts_inside:
        return f"({text} RLIKE r'{OPENS_FROM_OUTSIDE}')"
    return f"({text} RLIKE r'{STAYS_INSIDE}' OR {text} RLIKE r'{REOPENS_FROM_INSIDE}')"


def csv_cells_sql(record: str) -> str:
    """Split one CSV record into its raw cells (still quoted).

    Records without a double quote, nearly all of them, are cut with a
    plain split; only the others go through the quote-aware expression.
    """
    return (f"(CASE WHEN contains({record}, '\"') "
            f"THEN regexp_extract_all(concat(',', {record}), r'{CELL_PATTERN}', 1) "
            f"ELSE split({record}, ',', -1) END)")


def unquote_cell_sql(cell: str) -> str:
    """Remove the quotes around a cell and undouble the quotes inside it."""
    inner = f"regexp_extract({cell}, r'{QUOTED_PATTERN}', 1)"
    tail = f"regexp_extract({cell}, r'{QUOTED_PATTERN}', 2)"
    unquoted = (f"CASE WHEN {cell} RLIKE r'{QUOTED_PATTERN}' "
                f"THEN concat(replace({inner}, '\"\"', '\"'), {tail}) END")
    return f"(CASE WHEN startswith({cell}, '\"') THEN coalesce({unquoted}, {cell}) ELSE {cell} END)"


def cell_at_sql(cells: str, position: str) -> str:
    """The unquoted cell at a 1-based position; null when the record is short."""
    return unquote_cell_sql(
        f"try_element_at({cells}, CASE WHEN {position} >= 1 THEN {position} END)")


def _name(col: str) -> str:
    return f"`{col}`"


def strip_line_end(line: str, first_line: str | None = None) -> Column:
    return F.expr(strip_line_end_sql(_name(line), first_line))


def csv_cells(record: str) -> Column:
    return F.expr(csv_cells_sql(_name(record)))


def unquote_cell(cell: str) -> Column:
    return F.expr(unquote_cell_sql(_name(cell)))


def cell_at(cells: str, position: str) -> Column:
    return F.expr(cell_at_sql(_name(cells), _name(position)))
