"""Reading delivered store CSV files that are held as one row per line.

Each store till delivers a CSV file. The files are stored as a table of
lines (``store_lines``) next to a table of file facts (``store_files``).
This module reads them back as typed sales records the way a CSV reader
would: the header names the columns, cells bind by name, quoted fields may
contain commas, doubled quotes and line breaks, blank lines are skipped,
and missing-value tokens become nulls.

How it scales. A record can only span lines inside a quoted field. Each
line with a quote is a transition of the quote state (where it ends, for a
start outside or inside quotes, as a CSV reader sees it); other lines keep
the state. The running state is computed in two levels so no file, however
large, has to be handled by one task:

1. Lines are cut into chunks of ``chunk_lines`` consecutive line numbers.
   A partial aggregation keeps, per chunk, its quote lines (at most
   ``chunk_lines``) and folds them into the chunk's own transition.
2. Running windows over the small chunk table give every chunk its state
   at its first line; from it each quote line's state before and after,
   and so the quoted spans: the lines from an opening quote to its close.
3. Lines join their chunk on ``(file_name, chunk)``, which also brings the
   file's header positions and store facts. Lines outside every span are
   records on their own. Lines inside a span (rare) are grouped by the
   span's first line and joined with line feeds.

The only shuffle of the line table is keyed by ``(file_name, chunk)``, so
a file with a third of all lines is still spread over many tasks. The
chunk table is checkpointed (written to the session's checkpoint folder),
so building the parse runs one small job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestally.functions.csv_text import (
    cell_at_sql,
    csv_cells_sql,
    ends_inside_sql,
    strip_line_end_sql,
    unquote_cell_sql,
)
from salestally.functions.numbers import PARSERS_SQL, null_if_missing_sql
from salestally.schemas import (
    BAD_NUMBER,
    EXTRA_FIELDS,
    MISSING_COLUMN,
)

DEFAULT_CHUNK_LINES = 1024

FILE_FACTS = ("store_code", "business_date", "delivered_at")
_COLUMNS = ("product_id", "quantity", "sale_amount")


@dataclass(frozen=True)
class StoreParse:
    """The result of reading store files.

    ``files``: one row per delivered file with its store facts, its header
    line and ``header_ok`` (the header names product_id, quantity and
    sale_amount).

    ``records``: one row per CSV record of a file whose header is ok, with
    the line it starts on, its typed values, ``reason`` (null when the
    record is readable, else why it was set aside), ``raw_record``, and any
    further columns asked for, as text.
    """

    files: DataFrame
    records: DataFrame

    def sales(self) -> DataFrame:
        """Readable records, nulls kept: what the store extract returns."""
        return self.records.where(F.col("reason").isNull())

    def rejected(self) -> DataFrame:
        """Every record or file set aside, with the reason."""
        bad_records = self.records.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "reason", "raw_record")
        bad_files = self.files.where(~F.col("header_ok")).select(
            "file_name",
            F.lit(1).alias("line_no"),
            F.lit(MISSING_COLUMN).alias("reason"),
            F.coalesce(F.col("header_line"), F.lit("")).alias("raw_record"))
        return bad_records.unionByName(bad_files)


# The quote state a chunk of lines leaves behind, as a function of the state
# it starts in: "o" for a start outside quotes, "i" for a start inside.
_COMPOSE = ("aggregate(quote_lines, named_struct('o', false, 'i', true), (acc, x) -> "
            "named_struct('o', IF(acc.o, x.i2i, x.o2i), 'i', IF(acc.i, x.i2i, x.o2i)))")
# The quote lines that open or close a span, from the chunk's start state. Lines
# whose quotes are all closed again change nothing and aren't copied along.
_STEPS = ("aggregate(quote_lines, named_struct('s', starts_inside, 'steps', "
          "filter(array(named_struct('line_no', 0, 'before', false, 'after', false)), x -> false)), "
          "(acc, x) -> named_struct('s', IF(acc.s, x.i2i, x.o2i), 'steps', "
          "IF(acc.s = IF(acc.s, x.i2i, x.o2i), acc.steps, concat(acc.steps, "
          "array(named_struct('line_no', x.line_no, 'before', acc.s, 'after', NOT acc.s)))))).steps")


def _chunk_states(lines: DataFrame) -> DataFrame:
    """Per chunk: the quote state at its start, its quote lines' states and the file's header.

    A line without a quote leaves the state as it is; every other line is
    a transition (where it ends for a start outside or inside quotes).
    Within a chunk the transitions are folded in line order (at most
    ``chunk_lines`` of them). Across the chunks of a file the fold is a
    running window: a chunk whose end state does not depend on its start
    fixes the state, and a chunk that flips it counts; the state at a
    chunk's start follows from the last fixing chunk and the flips since.
    The header (line 1) is picked up by the same aggregation, in chunk 0.
    """
    changes = ~(~F.col("o2i") & F.col("i2i"))
    chunks = lines.groupBy("file_name", "chunk").agg(
        F.sort_array(F.collect_list(F.when(F.col("quoted") & changes,
                                           F.struct("line_no", "o2i", "i2i")))).alias("quote_lines"),
        F.max("line_no").alias("last_line"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("first_line"),
    ).select("*", F.expr(_COMPOSE).alias("f"),
             F.expr("try_element_at(filter(quote_lines, x -> NOT x.i2i), 1).line_no")
             .alias("first_close"))
    # Frames that grow from the partition start are evaluated in one pass;
    # a frame ending at the partition end would be recomputed for every row.
    whole_file = Window.partitionBy("file_name")
    before = whole_file.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    upto = whole_file.orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    after = whole_file.orderBy(F.col("chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    fixes = F.col("f.o") == F.col("f.i")
    flips = (F.col("f.o") & ~F.col("f.i")).cast("int")
    states = chunks.select(
        "*", F.sum(flips).over(upto).alias("flips_upto"),
        F.min("first_close").over(after).alias("next_close"),
        F.max("last_line").over(whole_file).alias("file_last_line"),
    ).select(
        "*", F.last(F.when(fixes, F.struct(F.col("f.o").alias("state"),
                                           F.col("flips_upto").alias("flips"))), True)
        .over(before).alias("last_fix"),
    ).select(
        "*", (F.coalesce(F.col("last_fix.state"), F.lit(False))
              != ((F.col("flips_upto") - flips - F.coalesce(F.col("last_fix.flips"), F.lit(0)))
                  % 2 == 1)).alias("starts_inside"),
    )
    return states.select("*", F.expr(_STEPS).alias("steps"))


def _position(column: str, names: Mapping[str, str]) -> Column:
    """Where the header names ``column``, from 1; 0 if it doesn't.

    Without the name itself, the one cell counts that ``names`` maps to it.
    """
    position = F.coalesce(F.array_position("names", column), F.lit(0))
    others = [cell for cell, meant in names.items() if meant == column]
    if others:
        misnamed = F.filter("names", lambda cell: cell.isin(others))
        position = F.when((position == 0) & (F.size(misnamed) == 1),
                          F.array_position("names", F.get(misnamed, 0))).otherwise(position)
    return position.cast("int")


def _file_facts(store_files: DataFrame, chunks: DataFrame, more: Sequence[str],
                names: Mapping[str, str]) -> DataFrame:
    """Per delivered file: store facts, header text and column positions."""
    header = chunks.where(F.col("chunk") == 0).select(
        "file_name", F.expr(strip_line_end_sql("first_line", "true")).alias("header_line"))
    files = (store_files.select("file_name", *FILE_FACTS).join(header, "file_name", "left")
             .withColumn("names", F.expr(f"transform({csv_cells_sql('header_line')}, "
                                         f"c -> {unquote_cell_sql('c')})")))
    position = {c: _position(c, names) for c in (*_COLUMNS, *more)}
    facts = F.struct(
        "file_name", *FILE_FACTS, "header_line",
        F.coalesce(F.size("names"), F.lit(0)).alias("header_size"),
        *[at.alias(f"pos_{c}") for c, at in position.items()],
        F.least(*[position[c] > 0 for c in _COLUMNS]).alias("header_ok"),
    )
    # A generator keeps filters on header_ok from copying the header
    # parsing into the plans below.
    return files.select(F.inline(F.array(facts)))


def _quoted_spans(chunks: DataFrame, chunk_lines: int) -> DataFrame:
    """Line ranges of records that continue over a line break inside quotes.

    A span opens at a line that starts outside quotes and ends inside, and
    closes at the next line that ends outside: later in the same chunk, or
    the first closing line of a following chunk, or the end of the file
    when the quote never closes. Each span is listed once per chunk it
    touches, so lines find their span with an equi-join on
    ``(file_name, chunk)``.
    """
    opened = chunks.select(
        "file_name", "next_close", "file_last_line", "steps",
        F.posexplode("steps").alias("i", "step"),
    ).where(~F.col("step.before") & F.col("step.after"))
    in_chunk = F.expr("try_element_at(filter(slice(steps, i + 2, size(steps)), "
                      "x -> NOT x.after), 1).line_no")
    spans = opened.select(
        "file_name", F.col("step.line_no").alias("span_open"),
        F.coalesce(in_chunk, F.col("next_close"), F.col("file_last_line")).alias("span_close"),
    )
    first_chunk = F.floor((F.col("span_open") - 1) / chunk_lines).cast("int")
    last_chunk = F.floor((F.col("span_close") - 1) / chunk_lines).cast("int")
    return spans.select(
        F.col("file_name").alias("span_file"),
        F.explode(F.sequence(first_chunk, last_chunk)).alias("span_chunk"),
        "span_open", "span_close",
    )


def _typed_records(records: DataFrame, more: Sequence[str]) -> DataFrame:
    """Bind cells by header position, type them and give a reason if unreadable.

    Cells are cut once; the bound cells are unquoted and checked for
    missing-value tokens, then typed. A record with more cells than its
    header is 'extra_fields'; one with a non-null required cell that does
    not type is 'bad_number'.
    """
    keep = ["file_name", "line_no", *FILE_FACTS, "raw_record"]
    cut = records.selectExpr(*keep, "header_size", *[f"pos_{c}" for c in (*_COLUMNS, *more)],
                             f"{csv_cells_sql('raw_record')} AS cells")
    bound = cut.selectExpr(
        *keep, "size(cells) > header_size AS too_long",
        *[f"{null_if_missing_sql(cell_at_sql('cells', f'pos_{c}'))} AS text_{c}" for c in (*_COLUMNS, *more)])
    return _finish(bound, more)


def _finish(bound: DataFrame, more: Sequence[str]) -> DataFrame:
    """Give each bound record its reason and its typed values (null when rejected)."""
    valid = " AND ".join(f"(text_{c} IS NULL OR {PARSERS_SQL[c](f'text_{c}')} IS NOT NULL)"
                         for c in _COLUMNS)
    reason = (f"CASE WHEN too_long THEN '{EXTRA_FIELDS}' "
              f"WHEN NOT ({valid}) THEN '{BAD_NUMBER}' END")
    values = ", ".join(f"'{c}', CASE WHEN reason IS NULL THEN {PARSERS_SQL[c](f'text_{c}')} END"
                       for c in _COLUMNS)
    texts = "".join(f", '{c}', text_{c}" for c in more)
    facts = ", ".join(f"'{c}', {c}" for c in ["file_name", "line_no", *FILE_FACTS])
    # Emitting the typed record through a generator keeps later filters on
    # reason or on null values above this point: pushed below, they would
    # copy the whole parsing expression into the join and run it twice.
    return (bound.selectExpr("*", f"{reason} AS reason")
            .selectExpr(f"inline(array(named_struct({facts}, {values}, "
                        f"'reason', reason, 'raw_record', raw_record{texts})))"))


def parse_store_files(store_files: DataFrame, store_lines: DataFrame,
                      chunk_lines: int = DEFAULT_CHUNK_LINES, more: Sequence[str] = (),
                      names: Mapping[str, str] | None = None) -> StoreParse:
    """Read every delivered store file into typed records.

    ``store_files`` needs file_name and the store facts; ``store_lines``
    needs file_name, line_no (1-based) and line. Lines of files that are
    not in ``store_files`` are ignored. ``more`` names further columns to
    keep as text; files without them give null. ``names`` maps header cells
    to the required columns they are known to mean; it is used for files that lack these columns.
    """
    if chunk_lines < 1:
        raise ValueError("chunk_lines must be positive")
    text = strip_line_end_sql("line", "line_no = 1")
    lines = store_lines.select(
        "file_name", "line_no", "line",
        F.floor((F.col("line_no") - 1) / chunk_lines).cast("int").alias("chunk"),
        F.col("line").contains('"').alias("quoted"),
        F.expr(f"contains(line, '\"') AND {ends_inside_sql(text, False)}").alias("o2i"),
        F.expr(f"NOT contains(line, '\"') OR {ends_inside_sql(text, True)}").alias("i2i"),
    )
    # The chunk table is small (one row per chunk_lines lines) and feeds
    # three branches that need different columns of it; written once to the
    # checkpoint folder, it spares the line table two more passes.
    chunks = _chunk_states(lines).checkpoint(eager=True)
    files = _file_facts(store_files, chunks, more, names or {})
    spans = _quoted_spans(chunks, chunk_lines)

    readable = files.where(F.col("header_ok")).drop("header_ok", "header_line")
    chunk_facts = chunks.select("file_name", "chunk").join(readable, "file_name")
    text = F.expr(text)

    in_span = ((F.col("file_name") == F.col("span_file")) & (F.col("chunk") == F.col("span_chunk"))
               & F.col("line_no").between(F.col("span_open"), F.col("span_close")))
    # Lines are always shuffled by (file_name, chunk), never broadcast: the
    # typing that follows is the costly step and must run in many tasks.
    # The chunk side is small and may still be broadcast at run time.
    single = (lines.hint("merge").join(chunk_facts, ["file_name", "chunk"])
              .join(spans, in_span, "left_anti")
              .where(F.col("line_no") > 1)
              .withColumn("raw_record", text)
              .where(F.col("raw_record") != ""))

    span_lines = lines.join(spans, in_span).where(F.col("span_open") > 1)
    multi = (span_lines
             .groupBy("file_name", "span_open")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", text.alias("text")))).alias("parts"))
             .select("file_name", F.col("span_open").alias("line_no"),
                     F.array_join(F.col("parts.text"), "\n").alias("raw_record"))
             .join(readable, "file_name"))

    columns = ["file_name", "line_no", *FILE_FACTS, "header_size",
               *[f"pos_{c}" for c in (*_COLUMNS, *more)], "raw_record"]
    records = single.select(*columns).unionByName(multi.select(*columns))
    return StoreParse(files=files, records=_typed_records(records, more))
