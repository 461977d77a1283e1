"""CSV post exports stored as physical lines ``(file_name, line_no, line)``, read per RFC 4180.

Each file's line 1 is its header; the column set and order may differ from file to file. A
record can span lines when a quoted field holds a line break, so where a record starts depends
on every earlier line of the file. A file is nevertheless read by many tasks, a block of lines each:

1. every line gets its effect on the one bit of parser state carried across a line break
   (inside a quoted field or not): a regular expression tells, for each possible state at the
   start of the line, the state at its end. The four possible effects are "always outside",
   "always inside", "keep" and "flip";
2. effects combine: the state before a line is the value forced by the last "always" line before it,
   flipped once per "flip" line since then. So a block of lines has one effect too, and one row for each
   block tells with which state, and after how many records, the next one starts;
3. lines starting outside a quoted field start a record (blank ones are skipped); the lines of a
   record are joined with line breaks and split into fields by a regular expression.

A record whose field count differs from its header's is malformed; ``malformed_records`` lists
them with their file and first line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.dates import parse_post_time

POST_CSV_COLUMNS = ("user_name", "user_location", "user_followers", "date", "text", "hashtags",
                    "source", "is_retweet", "lang")

# Lines that one task reads at once: a few MB.
BLOCK_LINES = 50_000

_BOM = "﻿"
# Field grammar. A quoted field runs from its opening quote to the closing one, doubled quotes
# standing for one quote; anything after the closing quote up to the next comma is kept (as
# lenient readers do). An unquoted field is anything without a comma; a quote inside is literal.
_QUOTED_BODY = r'(?:[^"]|"")*+'
# (An empty field is one followed by a comma or the end, so that it never takes the comma in
# front of an opening quote.)
_FIELD = rf'(?:"{_QUOTED_BODY}"[^,]*+|[^",][^,]*+|(?=,|\z))'
# A line that starts outside a quoted field ends inside one when its last field opens a quote
# and never closes it.
_OPENS_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_BODY}\z'
# A line that starts inside a quoted field stays inside when it has no closing quote at all, and
# ends inside again when, after closing, its last field opens a new quote.
_STAYS_QUOTED = rf'\A{_QUOTED_BODY}\z'
_REOPENS_QUOTE = rf'\A{_QUOTED_BODY}"[^,]*+(?:,{_FIELD})*+,"{_QUOTED_BODY}\z'
# One field with the comma before it, for splitting a record with a comma put in front, so
# that every match consumes its separator and no field is lost to an empty match.
_FIELD_WITH_SEP = rf',("{_QUOTED_BODY}"[^,]*+|[^,]*+)'
_QUOTED_VALUE = rf'(?s)\A"({_QUOTED_BODY})"(.*)\z'


# A list of tags in single quotes.
_TAG_LIST = r"\A\[(?:'[^']*'(?:,\s*'[^']*')*)?\]\z"


def _strip_cr(line: Column) -> Column:
    """A '\\r' ending a line belongs to the line break."""
    return F.regexp_replace(line, r"\r\z", "")


def _state_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add what the rows before do to the state: ``known`` (the last forced value, or null) and ``flipped`` since then.

    ``forced`` and ``flip`` say what each row does: it forces a value, flips the state, or keeps it.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    before, through = window.rowsBetween(Window.unboundedPreceding, -1), window.rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("_flips", F.sum("flip").over(through))
    at_forced = F.last(F.when(F.col("forced").isNotNull(), F.col("_flips")), True).over(before)
    flips = F.coalesce(F.last("_flips").over(before), F.lit(0)) - F.coalesce(at_forced, F.lit(0))
    return (counted.withColumns({"known": F.last("forced", True).over(before), "flipped": F.pmod(flips, F.lit(2)).cast("int")})
            .drop("_flips"))


def _numbered_lines(lines: DataFrame, block_lines: int) -> DataFrame:
    """The lines of records, each with its record's number in the file: file_name, line_no, text, record_no."""
    text, block = _strip_cr(F.col("line")), F.floor(F.col("line_no") / block_lines).alias("block")
    # A line without quotes keeps the state.
    quoted = F.col("text").contains('"')
    opens = quoted & F.col("text").rlike(_OPENS_QUOTE)
    stays = ~quoted | F.col("text").rlike(_STAYS_QUOTED) | F.col("text").rlike(_REOPENS_QUOTE)
    effects = (lines.where(F.col("line_no") > 1).select("file_name", "line_no", block, text.alias("text"))
               .withColumns({"forced": F.when(opens & stays, 1).when(~opens & ~stays, 0), "flip": (opens & ~stays).cast("int")}))
    inside = lambda start: F.coalesce("known", F.lit(start) if isinstance(start, int) else start).bitwiseXOR(F.col("flipped")) == 1
    placed = _state_before(effects, ["file_name", "block"], "line_no")
    # Each block's own effect, and the records that start in it after either state.
    starts = lambda state: F.count_if(~inside(state) & (F.col("text") != ""))
    last = lambda value: F.max_by(value, "line_no")
    blocks = placed.groupBy("file_name", "block").agg(
        last(F.coalesce("forced", F.col("known").bitwiseXOR(F.col("flipped")).bitwiseXOR(F.col("flip")))).alias("forced"),
        last(F.when(F.coalesce("forced", "known").isNull(), F.col("flipped").bitwiseXOR(F.col("flip"))).otherwise(0)).alias("flip"),
        starts(0).alias("from_outside"), starts(1).alias("from_inside"))
    blocks = _state_before(blocks, ["file_name"], "block").withColumn("start", F.coalesce("known", F.lit(0)).bitwiseXOR(F.col("flipped")))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    held = F.when(F.col("start") == 0, F.col("from_outside")).otherwise(F.col("from_inside"))
    blocks = blocks.select("file_name", "block", "start", F.coalesce(F.sum(held).over(earlier), F.lit(0)).alias("records_before"))
    so_far = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    begins = ~inside(F.col("start")) & (F.col("text") != "")
    # Blank lines outside a record belong to no record; inside a quoted field they are data.
    return (placed.join(blocks, ["file_name", "block"])
            .withColumn("record_no", F.col("records_before") + F.sum(begins.cast("long")).over(so_far))
            .where(inside(F.col("start")) | (F.col("text") != "")).select("file_name", "line_no", "text", "record_no"))


def split_fields(record: Column) -> Column:
    """The fields of one record, unquoted: doubled quotes become one, empty unquoted fields NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_WITH_SEP), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.rlike(_QUOTED_VALUE),
        F.concat(F.replace(F.regexp_extract(f, _QUOTED_VALUE, 1), F.lit('""'), F.lit('"')),
                 F.regexp_extract(f, _QUOTED_VALUE, 2)))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f))


def headers(lines: DataFrame) -> DataFrame:
    """Per file: header names (byte-order mark and final '\\r' removed), BOM flag."""
    first = lines.where(F.col("line_no") == 1)
    text = _strip_cr(F.col("line"))
    return first.select(
        "file_name",
        F.split(F.regexp_replace(text, "\\A" + _BOM, ""), ",", -1).alias("header"),
        F.col("line").startswith(_BOM).alias("has_bom"))


def records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every record of every file: file_name, record_no, first_line, fields, header, n_header.

    Malformed records (field count differs from the header's) are included; blank lines are not. Lines are read in blocks
    of ``block_lines``, which has no influence on the result.
    """
    joined = (_numbered_lines(lines, block_lines).groupBy("file_name", "record_no")
              .agg(F.min("line_no").alias("first_line"),
                   F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines")))
    text = F.array_join(F.transform("_lines", lambda x: x["text"]), "\n")
    hdr = headers(lines).select("file_name", "header")
    return (joined.select("file_name", "record_no", "first_line", split_fields(text).alias("fields"))
            .join(hdr, "file_name")
            .withColumn("n_header", F.size("header")))


def _by_header(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def read_posts_csv(lines: DataFrame) -> DataFrame:
    """Well-formed records as the nine post columns (strings), mapped by each file's header."""
    recs = records(lines).where(F.size("fields") == F.col("n_header"))
    return recs.select("file_name", "record_no",
                       *[_by_header(F.col("fields"), F.col("header"), c).alias(c) for c in POST_CSV_COLUMNS])


def typed_posts(posts: DataFrame) -> DataFrame:
    """Export records with typed values: followers, ``posted_at``, a list of hashtags and the share flag.

    A value that doesn't fit becomes null, and ``bad_columns`` names its column as in the file. Followers are digits only;
    hashtags are a list text such as ``['Mask', 'covid19']``; the flag is true or false in any letter case.
    """
    parsed = {
        "date": parse_post_time("date"),
        "hashtags": F.when(F.col("hashtags").rlike(_TAG_LIST), F.regexp_extract_all("hashtags", F.lit("'([^']*)'"), 1)),
        "is_retweet": F.when(F.lower("is_retweet").isin("true", "false"), F.lower("is_retweet") == "true"),
        "user_followers": F.when(F.col("user_followers").rlike(r"\A[0-9]+\z"), F.col("user_followers").try_cast("long")),
    }
    bad = [F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in parsed.items()]
    return posts.select(
        "file_name", "record_no", "user_name", "user_location", parsed["user_followers"].alias("user_followers"),
        parsed["date"].alias("posted_at"), "text", parsed["hashtags"].alias("hashtags"), "source",
        parsed["is_retweet"].alias("is_retweet"), "lang", F.array_compact(F.array(*bad)).alias("bad_columns"))


def malformed_records(lines: DataFrame) -> DataFrame:
    """Records whose field count differs from the header's, with file and first line number."""
    recs = records(lines).where(F.size("fields") != F.col("n_header"))
    return recs.select("file_name", "record_no", F.col("first_line").alias("line_no"),
                       F.size("fields").alias("n_fields"), F.col("n_header"))


def read_posts_csv_default(lines: DataFrame) -> DataFrame:
    """The one-line-per-record dialect: every non-blank line after the header is a record.

    Each line is parsed by Spark's CSV parser with its default options, as its file reader would: quoted
    line breaks are not honoured, so a post with a line break in its text splits into pieces, and doubled
    quotes are misread. Rows are kept even when the field count is off (missing columns are NULL, extra
    fields ignored); ``line_no`` gives the physical line.
    """
    hdr = headers(lines).select("file_name", "header")
    width = hdr.select(F.max(F.size("header"))).first()[0] or 1
    fields = F.from_csv("text", ", ".join(f"_{i} STRING" for i in range(width)))
    body = lines.where(F.col("line_no") > 1).select("file_name", "line_no", _strip_cr(F.col("line")).alias("text"))
    recs = (body.where(F.col("text") != "").join(hdr, "file_name").withColumn("_parsed", fields)
            .withColumn("fields", F.array(*[F.col("_parsed")[f"_{i}"] for i in range(width)])))
    return recs.select("file_name", "line_no",
                       *[_by_header(F.col("fields"), F.col("header"), c).alias(c) for c in POST_CSV_COLUMNS])


def export_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, header, BOM, CRLF line ends, records and malformed records."""
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"))
    recs = records(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.size("fields") != F.col("n_header")).alias("n_malformed"))
    z = F.lit(0).cast("long")
    return (per_file.join(headers(lines), "file_name", "left").join(recs, "file_name", "left")
            .select("file_name", "n_lines", "header", "has_bom", "crlf",
                    F.coalesce("n_records", z).alias("n_records"),
                    F.coalesce("n_malformed", z).alias("n_malformed")))
