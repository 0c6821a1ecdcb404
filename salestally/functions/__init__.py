"""Column expressions used by the sales jobs (all JVM-side, codegen-friendly)."""

from salestally.functions.csv_text import (
    cell_at,
    csv_cells,
    strip_line_end,
    unquote_cell,
)
from salestally.functions.dates import lookback_cutoff, utc_midnight
from salestally.functions.numbers import null_if_missing, parse_number

__all__ = [
    "cell_at", "csv_cells", "strip_line_end", "unquote_cell",
    "lookback_cutoff", "utc_midnight", "null_if_missing", "parse_number",
]
