"""CSV records from text lines, parsed with JVM regular expressions.

Input files arrive as tables of physical lines (``line_id``, ``file_name``,
``value``). These functions split lines into fields, skip headers, and glue
lines back into records when a quoted field spans lines, all as DataFrame
expressions so that every line is handled where it is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import new_output_folder

# One CSV field: either a quoted part ("..." with "" for a quote, possibly
# left open up to the end) followed by unquoted text, or unquoted text up to
# the next comma. The look-behind anchors each field right after a comma, so
# empty fields are kept. Possessive repeats keep matching linear and
# stack-safe on long descriptions.
CSV_FIELD_PATTERN = r'(?:^|(?<=,))((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'
# Splits a raw field into its quoted content and any trailing text.
QUOTED_FIELD_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'

# A raw field whose quote is still open at the end of the line.
OPEN_FIELD_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+$'
# Lines of a file whose records are assembled in one task.
BLOCK_LINES = 20_000

PRICE_HEADER = "make_name,model_name,price,year"
MARKET_HEADER = "city,year,price,model_name,daysonmarket,description"
MARKET_COLUMNS = ["city", "year", "price", "model_name", "daysonmarket", "description"]


def _unquote(raw: Column, empty_as_null: bool) -> Column:
    """Value of one raw field: quotes removed, ``""`` turned into ``"``."""
    quoted = F.concat(
        F.replace(F.regexp_extract(raw, QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(raw, QUOTED_FIELD_PATTERN, 2),
    )
    plain = F.when(raw != "", raw) if empty_as_null else raw
    return F.when(raw.startswith('"'), quoted).otherwise(plain)


def _raw_fields(line: Column) -> Column:
    """Fields with their quotes. Text after an open quote is one field, also if
    it ends in a comma, where the pattern finds an empty one more."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)
    swallowed = (F.element_at(raw, -1) == "") & F.try_element_at(raw, F.lit(-2)).rlike(OPEN_FIELD_PATTERN)
    return F.when(F.coalesce(swallowed, F.lit(False)), F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)


def ends_open(line: Column) -> Column:
    """Whether a line, read from outside quotes, ends inside a quoted field."""
    last = F.try_element_at(_raw_fields(line), F.lit(-1))
    return F.coalesce(line.contains('"') & last.rlike(OPEN_FIELD_PATTERN), F.lit(False))


def csv_fields(line: Column | str, empty_as_null: bool = False) -> Column:
    """Fields of one CSV record held in a string.

    Commas outside quotes separate fields; a quoted field loses its quotes
    and ``""`` inside becomes one quote; an unclosed quote runs to the end.
    With ``empty_as_null`` an unquoted empty field is null while a quoted
    empty field stays the empty string. An empty string has no fields.
    """
    c = F.col(line) if isinstance(line, str) else line
    fields = F.transform(_raw_fields(c), lambda f: _unquote(f, empty_as_null))
    return F.when(c == "", F.array().cast("array<string>")).otherwise(fields)


def plain_fields(line: Column | str) -> Column:
    """Fields of a line split at every comma; quotes are ordinary text."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def drop_header_lines(lines: DataFrame, header: str) -> DataFrame:
    """Lines that are not an exact copy of ``header``, wherever they are."""
    return lines.where(F.col("value") != F.lit(header))


def _small_table(df: DataFrame, name: str) -> DataFrame:
    path = new_output_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_first_lines(lines: DataFrame) -> DataFrame:
    """Lines without the first line of each file (the file's header).

    The first line ids, one per file, are written first. Spark then knows their
    size when it plans the join, and need not shuffle the text if they are few.
    """
    firsts = _small_table(lines.groupBy("file_name").agg(F.min("line_id").alias("line_id")), "first-lines")
    return lines.join(firsts, ["file_name", "line_id"], "left_anti")


def is_blank(value: Column) -> Column:
    return (value == "") | (value == "\r")


def _quote_states(lines: DataFrame) -> DataFrame:
    """Adds ``block``, and ``fixed`` and ``flips``: what a block's earlier lines do.

    A line leads from either state, outside or inside quotes, to a state of its
    own. If both lead to one, the state is known whatever came before;
    otherwise the line keeps the state or flips it. So within a block the state
    before a line is the last known one (``fixed``, null if there is none),
    changed if the number of flips since is odd.
    """
    within = Window.partitionBy("file_name", "block").orderBy("line_id")
    outside, inside = ends_open(F.col("value")), ends_open(F.concat(F.lit('"'), F.col("value")))
    led = lines.withColumn("block", F.floor(F.col("line_id") / BLOCK_LINES)).select(
        "file_name", "block", "line_id", "value", outside.alias("outside"), inside.alias("inside")
    )
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    flips = F.sum(F.when(F.col("outside") & ~F.col("inside"), 1).otherwise(0)).over(upto)
    counted = led.withColumn("all_flips", flips)
    known = F.when(F.col("outside") == F.col("inside"), F.struct("outside", "all_flips"))
    return (
        counted.withColumn("known", F.last(known, ignorenulls=True).over(upto))
        .withColumn("fixed", F.col("known.outside").cast("int"))
        .withColumn("flips", F.col("all_flips") - F.coalesce("known.all_flips", F.lit(0)))
    )


def _block_states(lines: DataFrame) -> DataFrame:
    """State before the first line of every block; one small row per block."""
    ends = lines.groupBy("file_name", "block").agg(
        F.max_by(F.struct("fixed", "flips"), "line_id").alias("end"), F.min("line_id").alias("first")
    )
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    flips = F.sum("end.flips").over(upto)
    summed = ends.withColumn("all_flips", flips)
    known = F.when(F.col("end.fixed").isNotNull(), F.struct(F.col("end.fixed"), F.col("end.flips"), "all_flips"))
    last = summed.withColumn("known", F.last(known, ignorenulls=True).over(before))
    so_far = F.coalesce(F.lag("all_flips").over(Window.partitionBy("file_name").orderBy("block")), F.lit(0))
    since = so_far - F.coalesce(F.col("known.all_flips") - F.col("known.flips"), F.lit(0))
    return last.select(
        "file_name",
        "block",
        ((F.coalesce("known.fixed", F.lit(0)) + since) % 2).alias("open"),
        F.min("first").over(Window.partitionBy("file_name")).alias("file_start"),
    )


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Glue physical lines into CSV records whose quoted fields may span lines.

    A quote opens a field only at the field's start; elsewhere it is ordinary
    text. A record starts at every line before which no quote is open. Lines of
    one record are joined with a newline in line order; a quote still open at
    the end of a file closes there. Returns ``file_name``, ``record_id`` (the
    line id of its first line), ``first_line`` (whether it starts the file)
    and ``value``.

    Files are solved in blocks of lines, in parallel: each block is worked out
    for both states it may begin in, and one small row per block settles which
    it was, and where a record that runs on from earlier blocks began.
    """
    states = _quote_states(lines)
    within = Window.partitionBy("file_name", "block").orderBy("line_id")
    after = (F.coalesce("fixed", "open") + F.col("flips")) % 2
    read = states.join(_block_states(states), ["file_name", "block"]).withColumn("after", after)
    starts = F.coalesce(F.lag("after").over(within), F.col("open")) == 0
    marked = read.withColumn("start", F.when(starts, F.col("line_id")))
    carried = marked.groupBy("file_name", "block").agg(F.max("start").alias("last_start"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("file_name", "block", F.max("last_start").over(before).alias("carried"))
    latest = F.max("start").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = marked.withColumn("latest", latest).join(carried, ["file_name", "block"])
    return (
        placed.withColumn("record_id", F.coalesce("latest", "carried"))
        .groupBy("file_name", "record_id")
        .agg(
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("line_id", "value"))), lambda x: x["value"]), "\n"
            ).alias("value"),
            (F.min("line_id") == F.min("file_start")).alias("first_line"),
            F.count("*").alias("n_lines"),
        )
    )


def _string_row(fields: Column, names: list[str]) -> list[Column]:
    return [F.try_element_at(fields, F.lit(i + 1)).alias(n) for i, n in enumerate(names)]


def scan_csv_strings(lines: DataFrame, names: list[str] = MARKET_COLUMNS) -> DataFrame:
    """CSV files held as lines, read by header with every field as text.

    The first line of each file is its header; blank lines give no row; every
    other line is one record, even if a quote is left open (the quote then
    runs to the end of the line). Unquoted empty and missing fields are null,
    a quoted empty field is the empty string, extra fields are ignored.
    """
    body = drop_first_lines(lines).where(~is_blank(F.col("value")))
    fields = csv_fields("value", empty_as_null=True)
    return body.select(*_string_row(fields, names))


def scan_csv_multiline(lines: DataFrame, names: list[str] = MARKET_COLUMNS) -> DataFrame:
    """As :func:`scan_csv_strings`, but a quoted field may span lines.

    Line breaks inside a field become one newline each; a quote still open
    at the end of a file closes there.
    """
    records = records_from_lines(lines).where(~F.col("first_line"))
    body = records.where(~is_blank(F.col("value")))
    fields = csv_fields("value", empty_as_null=True)
    return body.select(*_string_row(fields, names))


def scan_csv_by_name(lines: DataFrame, names: list[str], multiline: bool = False) -> DataFrame:
    """The columns ``names`` of CSV files held as lines, each file by its own header.

    Files may order their columns differently and have others; a column that a
    file lacks is null. The first line of a file is its header. If it ends in a
    carriage return, so do the file's records, and it belongs to no field. With
    ``multiline`` a quoted field may span lines; a large file is read in parallel
    all the same. Empty and missing fields are as in :func:`scan_csv_strings`.
    """
    if multiline:
        records = records_from_lines(lines).select("file_name", F.col("record_id").alias("line_id"), "value")
    else:
        records = lines
    headers = lines.groupBy("file_name").agg(F.min("line_id").alias("first"), F.min_by("value", "line_id").alias("header"))
    body = records.join(_small_table(headers, "csv-headers"), "file_name").where("line_id > first")
    ends = F.col("header").endswith("\r")
    header = csv_fields(F.regexp_replace("header", "^\ufeff|\r$", ""))
    value = F.when(ends, F.regexp_replace("value", "\r$", "")).otherwise(F.col("value"))
    rows = body.where(~is_blank(F.col("value"))).select(
        csv_fields(value, empty_as_null=True).alias("fields"), header.alias("header")
    )
    places = {name: F.nullif(F.array_position("header", name), F.lit(0)).cast("int") for name in names}
    return rows.select(*(F.try_element_at("fields", place).alias(name) for name, place in places.items()))
