"""Raw text lines to typed tables.

Each parser takes the raw table (one line per row plus where it came from) and
returns a :class:`Parsed` pair: the typed rows of valid lines and the
quarantine of the others, holding the line's identity and raw text. Parsing is
one projection of built-in expressions; no row enters Python, and both halves
are lazy plans over the same scan, so a job pays only for the half it writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (
    COUNT_PATTERN,
    LONG_PATTERN,
    field_at,
    fields,
    integer_list,
    is_decimal_number,
    is_int32,
    is_integer,
    parse_time,
    pieces,
)


@dataclass
class Parsed:
    valid: DataFrame
    invalid: DataFrame


def with_pieces(df: DataFrame, pieces_expr: Column, *keep: str) -> DataFrame:
    """``keep`` columns plus ``_f``, the split line, computed once per row.

    The pieces come out of a generator (a one-element ``explode``) rather than
    a projection: Catalyst pushes filters through projections by substituting
    the projected expression, which would split the line again for every
    field a validity check reads, while filters on a generator's output stay
    above it.
    """
    return df.select(*keep, F.explode(F.array(pieces_expr)).alias("_f"))


def _at(i: int) -> Column:
    """0-based element of the split line, NULL when the line is shorter."""
    return field_at(F.col("_f"), i)


def _split(df: DataFrame, valid: Column, columns: list[Column], keep: list[str],
           keep_line: bool = False) -> Parsed:
    tagged = df.select(*keep, valid.alias("_valid"), *columns)
    good = tagged.where(F.col("_valid")).drop("_valid", *([] if keep_line else ["line"]))
    bad = tagged.where(~F.coalesce(F.col("_valid"), F.lit(False))).select(*keep)
    return Parsed(good, bad)


def parse_delimited(raw: DataFrame, column: str, sep: str, spec: dict[str, tuple[int, str]],
                    keep: Sequence[str] = (), drop_trailing: bool = False) -> Parsed:
    """Delimited text to typed columns by position.

    ``spec`` maps an output name to ``(position, type)``; positions are
    0-based, negative ones count from the end. A row is valid when every
    position exists and every value casts to its type; invalid rows go to the
    quarantine with the ``keep`` columns and the raw text.
    """
    split = fields(column, sep) if drop_trailing else pieces(column, sep)
    staged = with_pieces(raw, split, *keep, column)
    valid = None
    columns = []
    for name, (pos, dtype) in spec.items():
        value = _at(pos)
        typed = value if dtype == "string" else value.try_cast(dtype)
        ok = value.isNotNull() & typed.isNotNull()
        valid = ok if valid is None else valid & ok
        columns.append(typed.alias(name))
    tagged = staged.select(*keep, column, F.coalesce(valid, F.lit(False)).alias("_valid"), *columns)
    return Parsed(tagged.where("_valid").drop("_valid", column), tagged.where(~F.col("_valid")).select(*keep, column))


# --- clickstream ----------------------------------------------------------------------

_ID_LIST = f"(?:null|{LONG_PATTERN}(?:,{LONG_PATTERN})*)"
# The whole clickstream line: 13 fields split by `_`, with their shapes; empty pieces at the end don't count.
ACTION_LINE_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_" + LONG_PATTERN + r"_[^_]*_" + LONG_PATTERN
    + r"_[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}_[^_]*_" + LONG_PATTERN + "_" + LONG_PATTERN
    + "_" + "_".join([_ID_LIST] * 4) + "_" + LONG_PATTERN + r"_*\z"
)


def _id_list(c: Column) -> Column:
    return F.when(c != "null", integer_list(c))


def parse_action_lines(raw: DataFrame) -> Parsed:
    """Clickstream lines of 13 ``_`` fields to the actions table.

    One anchored regex checks the shape of the whole line (field count,
    integers that fit a long, id lists, date and time layout); the date and
    time must also be real. Sentinels become NULL (``null`` keyword or list,
    ``-1`` click ids), id lists become ``array<bigint>`` in written order with
    repeats.
    """
    staged = with_pieces(raw, pieces("line", "_"), "line_id", "file_name", "line")
    action_date = F.to_date(F.try_to_timestamp(_at(0), F.lit("yyyy-MM-dd")))
    action_time = F.try_to_timestamp(_at(4), F.lit("yyyy-MM-dd HH:mm:ss"))
    valid = F.col("line").rlike(ACTION_LINE_SHAPE) & action_date.isNotNull() & action_time.isNotNull()
    click_cat = _at(6).try_cast("bigint")
    click_prod = _at(7).try_cast("bigint")
    columns = [
        action_date.alias("action_date"),
        _at(1).try_cast("bigint").alias("user_id"),
        _at(2).alias("session_id"),
        _at(3).try_cast("bigint").alias("page_id"),
        action_time.alias("action_time"),
        F.when(_at(5) != "null", _at(5)).alias("search_keyword"),
        F.when(click_cat != -1, click_cat).alias("click_category_id"),
        F.when(click_prod != -1, click_prod).alias("click_product_id"),
        _id_list(_at(8)).alias("order_category_ids"),
        _id_list(_at(9)).alias("order_product_ids"),
        _id_list(_at(10)).alias("pay_category_ids"),
        _id_list(_at(11)).alias("pay_product_ids"),
        _at(12).try_cast("bigint").alias("city_id"),
    ]
    return _split(staged, F.coalesce(valid, F.lit(False)), columns, ["line_id", "file_name", "line"])


# --- web access log ------------------------------------------------------------------

_ACCESS_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MIN_REQUEST_FIELDS = 7
FULL_LINE_FIELDS = 12


def access_fields(raw: DataFrame) -> DataFrame:
    """Access lines with their space fields (trailing empty pieces dropped).

    Field 0 of a line with any space is the text before its first space, so
    jobs that need only the client address take it with ``substring_index``.
    """
    return with_pieces(raw, fields("line", " "), "line_id", "line")


def request_time(f: Column) -> Column:
    return parse_time(field_at(f, 3), "dd/MM/yyyy:HH:mm:ss", _ACCESS_TIME_SHAPE)


def parse_access_lines(raw: DataFrame) -> Parsed:
    """Access lines to requests: at least 7 fields and a real time in field 3."""
    staged = access_fields(raw)
    f = F.col("_f")
    n = F.size(f)
    t = request_time(f)
    valid = (n >= MIN_REQUEST_FIELDS) & t.isNotNull()
    status = field_at(f, 8)
    size = field_at(f, 9)
    columns = [
        _at(0).alias("client_ip"),
        t.alias("request_time"),
        _at(5).alias("method"),
        _at(6).alias("url"),
        F.when((n >= 10) & is_int32(status), status.try_cast("int")).alias("status"),
        F.when((n >= 10) & is_integer(size), size.try_cast("bigint")).alias("bytes"),
        (n >= FULL_LINE_FIELDS).alias("full_line"),
    ]
    return _split(staged, F.coalesce(valid, F.lit(False)), columns, ["line_id", "line"])


def request_lines(raw: DataFrame) -> DataFrame:
    """Access lines with at least 7 fields, with client IP text and URL."""
    staged = access_fields(raw)
    return staged.where(F.size("_f") >= MIN_REQUEST_FIELDS).select(
        "line_id", F.substring_index("line", " ", 1).alias("client_ip"), _at(6).alias("url")
    )


# --- orders ---------------------------------------------------------------------------

ORDER_HEADER = "order_id,user_id,product_id,price,quantity"


# A valid order line: three non-empty text fields, a price with at most two
# decimals that fits decimal(18,2), and a quantity that fits an int.
ORDER_LINE_SHAPE = r"^[^,]+,[^,]+,[^,]+,[0-9]{1,16}(?:\.[0-9]{1,2})?,-?[0-9]{1,10}\z"


def _order_line_valid() -> Column:
    return F.coalesce(F.col("line").rlike(ORDER_LINE_SHAPE) & _at(4).try_cast("int").isNotNull(), F.lit(False))


def parse_order_lines(raw: DataFrame) -> Parsed:
    """CSV order lines to typed rows; header lines are neither valid nor quarantined."""
    body = raw.where(F.col("line") != ORDER_HEADER)
    staged = with_pieces(body, pieces("line", ","), "line_id", "file_name", "line")
    columns = [
        _at(0).alias("order_id"),
        _at(1).alias("user_id"),
        _at(2).alias("product_id"),
        _at(3).try_cast("decimal(18,2)").alias("price"),
        _at(4).try_cast("int").alias("quantity"),
    ]
    return _split(staged, _order_line_valid(), columns, ["line_id", "file_name", "line"])


def tag_order_lines(raw: DataFrame) -> DataFrame:
    """Every order line, parsed, with its kind: ``header``, ``valid`` or ``invalid`` (one pass)."""
    staged = with_pieces(raw, pieces("line", ","), "line_id", "file_name", "line")
    valid = _order_line_valid()
    kind = F.when(F.col("line") == ORDER_HEADER, F.lit("header")).when(valid, F.lit("valid")).otherwise(
        F.lit("invalid"))
    is_valid = kind == "valid"
    return staged.select(
        "line_id", "file_name", "line", kind.alias("kind"),
        F.when(is_valid, _at(0)).alias("order_id"),
        F.when(is_valid, _at(1)).alias("user_id"),
        F.when(is_valid, _at(2)).alias("product_id"),
        F.when(is_valid, _at(3).try_cast("decimal(18,2)")).alias("price"),
        F.when(is_valid, _at(4).try_cast("int")).alias("quantity"),
    )


def order_file_day(file_name: Column) -> Column:
    """The ``yyyyMMdd`` after ``orders/`` in an order file name, as a date."""
    digits = F.regexp_extract(file_name, r"orders/([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd"))).cast("date")


# --- phone traffic --------------------------------------------------------------------


# A usable traffic line: at least three leading fields, then upload and download
# (non-negative, fitting a long) and an int status, then only trailing tabs.
TRAFFIC_LINE_SHAPE = r"^(?:[^\t]*\t){3,}" + COUNT_PATTERN + r"\t" + COUNT_PATTERN + r"\t-?[0-9]{1,10}\t*\z"


def parse_traffic_lines(raw: DataFrame, keep_line: bool = False) -> Parsed:
    """Tab lines of 7 or 8 fields; up, down and status counted from the end.

    One anchored regex checks the line (at least six fields once trailing
    empty fields are dropped, numeric last three); the status must also fit
    an int.
    """
    staged = with_pieces(raw, fields("line", "\t"), "line_id", "file_name", "line")
    f = F.col("_f")
    up, down, status = field_at(f, -3), field_at(f, -2), field_at(f, -1)
    valid = F.coalesce(
        F.col("line").rlike(TRAFFIC_LINE_SHAPE) & status.try_cast("int").isNotNull(), F.lit(False)
    )
    columns = [
        _at(1).alias("phone"),
        up.try_cast("bigint").alias("up"),
        down.try_cast("bigint").alias("down"),
        status.try_cast("int").alias("status"),
    ]
    return _split(staged, valid, columns, ["line_id", "file_name", "line"], keep_line)


# --- ad clicks ------------------------------------------------------------------------


def parse_ad_lines(raw: DataFrame) -> Parsed:
    """Space lines ``time province city user ad``, all integers; spaces at the end don't count."""
    staged = with_pieces(raw, fields("line", " "), "line_id", "line")
    ok = None
    for i in range(5):
        ok = is_integer(_at(i)) if ok is None else ok & is_integer(_at(i))
    valid = (F.size("_f") == 5) & F.coalesce(ok, F.lit(False))
    names = ["time_ms", "province", "city", "user_id", "ad"]
    columns = [_at(i).try_cast("bigint").alias(n) for i, n in enumerate(names)]
    return _split(staged, valid, columns, ["line_id", "line"])


# --- IP rules -------------------------------------------------------------------------


def parse_ip_rules(raw: DataFrame) -> DataFrame:
    """Pipe-separated rules to ``(lo, hi, province)``; unusable rules are dropped."""
    staged = with_pieces(raw, pieces("line", "|"), "line_no")
    return staged.where(
        (F.size("_f") >= 7) & F.coalesce(is_integer(_at(2)) & is_integer(_at(3)), F.lit(False))
    ).select(
        "line_no",
        _at(2).try_cast("bigint").alias("lo"),
        _at(3).try_cast("bigint").alias("hi"),
        _at(6).alias("province"),
    )


# --- topic records --------------------------------------------------------------------

TOPIC_KEY = ["topic", "part_no", "log_offset"]


def distinct_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per record identity; redelivered copies collapse."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.dropDuplicates(TOPIC_KEY)


def parse_order_values(records: DataFrame) -> Parsed:
    """``order_no ip category product_id price`` values of the ``orders`` topic."""
    staged = with_pieces(records, pieces("msg_value", " "), *records.columns)
    valid = (F.size("_f") == 5) & F.coalesce(is_decimal_number(_at(4)), F.lit(False))
    columns = [
        _at(0).alias("order_no"),
        _at(1).alias("ip"),
        _at(2).alias("category"),
        _at(3).alias("product_id"),
        _at(4).try_cast("decimal(18,2)").alias("price"),
    ]
    keep = list(records.columns)
    tagged = staged.select(*keep, valid.alias("_valid"), *columns)
    return Parsed(tagged.where("_valid").drop("_valid"), tagged.where(~F.col("_valid")).select(*keep))


DEVICE_FIELDS = "action string, active string, name string, version string, os string, Core string, mail string"


def is_json_object(value: Column) -> Column:
    """Whether ``value`` is one JSON object and nothing more."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(value).isNotNull() & alone, F.lit(False))


def parse_device_values(records: DataFrame) -> Parsed:
    """Device JSON objects to columns; ``active`` is a misspelling of ``action``."""
    parsed = F.from_json("msg_value", DEVICE_FIELDS)
    keep = list(records.columns)
    tagged = records.select(*keep, is_json_object(F.col("msg_value")).alias("_valid"), parsed.alias("_j"))
    j = F.col("_j")
    columns = [
        F.coalesce(j["action"], j["active"]).alias("action"),
        j["name"].alias("name"),
        j["version"].alias("version"),
        j["os"].alias("os"),
        j["Core"].alias("core"),
        j["mail"].alias("mail"),
    ]
    good = tagged.where("_valid").select(*keep, *columns)
    bad = tagged.where(~F.col("_valid")).select(*keep)
    return Parsed(good, bad)


def parse_vertex_values(records: DataFrame) -> Parsed:
    """``label,int,string`` values to labelled vertices."""
    keep = list(records.columns)
    staged = with_pieces(records, pieces("msg_value", ","), *keep)
    valid = (F.size("_f") == 3) & F.coalesce(is_int32(_at(1)), F.lit(False))
    columns = [_at(0).alias("label"), _at(1).try_cast("int").alias("property1"), _at(2).alias("property2")]
    tagged = staged.select(*keep, valid.alias("_valid"), *columns)
    return Parsed(tagged.where("_valid").drop("_valid"), tagged.where(~F.col("_valid")).select(*keep))
