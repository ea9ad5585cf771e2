"""Raw status lines: parse each line against the declared event schema.

A line is *good* when it is exactly one JSON object whose fields, where
present and not null, have the declared JSON types:

- ``status_id``: integer
- ``order_identifier``, ``dt_current_timestamp``: string
- ``status``: object with ``status_name`` string and ``timestamp`` number
  (integer, decimal or exponent form)

Unknown fields are ignored and absent ones read as NULL. Every other line is
*rejected*: blank lines, truncated objects, arrays, trailing commas, a leading
byte-order mark, duplicate keys, non-JSON markers and text where a number is
required. Good and rejected lines partition the input.

Most lines hold declared fields only, as ASCII texts without escapes and plain numbers. One pattern
recognises these whole (each field at most once, in any order), and they are read with the
event schema. Every other line is parsed into Spark's VARIANT type, whose parser is strict JSON
but ignores what follows a complete value. So a line is parsed as one field of an object
that a field with a truth value closes: if that is there, and the line holds no truth
value itself, the line is one value and nothing else. The types of all fields, read at
once, then tell whether it is an event with declared fields only. Any other line is parsed within an array too, where both succeed only if it is one value,
and its fields are looked at one by one. Results that several columns
use stand behind a generator of one row, which keeps the optimizer from repeating them.
Everything runs as built-in expressions; there is no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake import schemas

_INTEGER = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _kind(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path``; NULL when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _absent_or(kind: Column, *allowed: str) -> Column:
    return kind.isNull() | (kind == "VOID") | kind.isin(list(allowed))


def _absent_or_number(kind: Column) -> Column:
    return (
        kind.isNull()
        | (kind == "VOID")
        | kind.isin(_INTEGER + ["DOUBLE", "FLOAT"])
        | kind.startswith("DECIMAL")
    )


def _once(df: DataFrame, into: str, /, **columns: Column) -> DataFrame:
    """Add a struct of columns that are computed once per row, however often they are used."""
    return df.select("*", F.explode(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))).alias(into))


# A number as JSON writes it.
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# The types of a framed line that holds any of the declared fields and no others.
_TEXT, _TIME = "(STRING|VOID)", r"(BIGINT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\)|VOID)"
_STATUS = rf"(VOID|OBJECT<((status_name: {_TEXT}|timestamp: {_TIME})(, )?)*>)"
_FIELDS = rf"dt_current_timestamp: {_TEXT}|order_identifier: {_TEXT}|status: {_STATUS}|status_id: (BIGINT|VOID)"
DECLARED_ONLY = rf"^OBJECT<event: OBJECT<(({_FIELDS})(, )?)*>, whole: BOOLEAN>$"


def _members(first: int, **values: str) -> str:
    """Pattern of an object with any of these fields; a field's empty group keeps it from coming twice."""
    fields = "|".join(rf'(?!\{n})"{name}": ?{value}()' for n, (name, value) in enumerate(values.items(), first))
    return rf'\{{(?:(?:{fields})(?:, ?(?=")|(?=\}})))*\}}'


# Events whose texts and numbers mean the same to every JSON parser.
_PLAIN_TEXT = r'(?:"[ !#-\[\]-~]*"|null)'
_PLAIN_INTEGER = "(?:0|[1-9][0-9]{0,17})"
_PLAIN_TIME = rf"(?:{_PLAIN_INTEGER}(?:\.[0-9]{{1,17}})?(?:[eE][+]?[0-9]{{1,2}})?|null)"
_PLAIN_STATUS = _members(1, status_name=_PLAIN_TEXT, timestamp=_PLAIN_TIME)
PLAIN_EVENT = "^" + _members(
    3,
    status=f"(?:{_PLAIN_STATUS}|null)",
    status_id=f"(?:{_PLAIN_INTEGER}|null)",
    order_identifier=_PLAIN_TEXT,
    dt_current_timestamp=_PLAIN_TEXT,
) + r"\z"


def parse_lines(lines: DataFrame, value_col: str = "value", quoted_times: bool = False) -> DataFrame:
    """Add ``is_good`` and the parsed, flattened event fields to each line.

    Fields are NULL on rejected lines. Extra fields that later producers added
    (``courier_position``, ``eta_minutes``) are extracted too, NULL where
    absent or of another type. With ``quoted_times`` an event time may also be a
    number in quotes.
    """
    raw = F.col(value_col)
    plain = _once(lines, "_plain", event=F.when(raw.rlike(PLAIN_EVENT), F.from_json(raw, schemas.STATUS_RAW)))
    event = F.col("_plain.event")
    frame = F.try_parse_json(F.concat(F.lit('{"event":'), raw, F.lit(',"whole":true}')))
    framed = _once(plain, "_framed", v=F.when(event.isNull(), frame))
    declared = F.schema_of_variant("_framed.v").rlike(DECLARED_ONLY) & ~raw.contains("true") & ~raw.contains("false")
    known = _once(framed, "_known", declared=F.coalesce(declared, F.lit(False)))
    is_declared = F.col("_known.declared")
    listed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    value = F.when(is_declared, F.try_variant_get("_framed.v", "$.event", "variant")).when(
        F.col("_framed.v").isNotNull(), F.try_variant_get(listed, "$[0]", "variant")
    )
    parsed = _once(known, "_parsed", v=value)
    v = F.col("_parsed.v")
    paths = {
        "id": "$.status_id", "order": "$.order_identifier", "emitted": "$.dt_current_timestamp",
        "status": "$.status", "name": "$.status.status_name", "time": "$.status.timestamp",
    }
    whole = F.schema_of_variant(v).startswith("OBJECT")
    looked_at = {"whole": whole} | {name: _kind(v, path) for name, path in paths.items()}
    typed = _once(parsed, "_t", **{name: F.when(event.isNull() & ~is_declared, found) for name, found in looked_at.items()})
    kind = {name: F.col(f"_t.{name}") for name in paths}
    quoted = F.lit(False)
    if quoted_times:
        text = F.when(kind["time"] == "STRING", F.try_variant_get(v, paths["time"], "string"))
        quoted = F.coalesce(text.rlike(NUMBER), F.lit(False))
    good = event.isNotNull() | is_declared | F.coalesce(
        F.col("_t.whole")
        & _absent_or(kind["id"], *_INTEGER)
        & _absent_or(kind["order"], "STRING")
        & _absent_or(kind["emitted"], "STRING")
        & (kind["status"].isNull() | (kind["status"] == "VOID") | kind["status"].startswith("OBJECT"))
        & _absent_or(kind["name"], "STRING")
        & (_absent_or_number(kind["time"]) | quoted),
        F.lit(False),
    )
    with_variant = typed.select(*lines.columns, event.alias("_event"), v.alias("_v"), good.alias("is_good"))
    pv = F.col("_v")

    def field(path: str, kind: str) -> Column:
        return F.when(F.col("is_good"), F.try_variant_get(pv, path, kind))

    def declared_field(path: str, kind: str) -> Column:
        return F.when(F.col("_event").isNotNull(), F.col(path.replace("$", "_event"))).otherwise(field(path, kind))

    return with_variant.withColumns(
        {
            "status_id": declared_field("$.status_id", "bigint"),
            "order_identifier": declared_field("$.order_identifier", "string"),
            "status_status_name": declared_field("$.status.status_name", "string"),
            "status_timestamp": declared_field("$.status.timestamp", "double"),
            "dt_current_timestamp": declared_field("$.dt_current_timestamp", "string"),
            "courier_position_lat": field("$.courier_position.lat", "double"),
            "courier_position_lon": field("$.courier_position.lon", "double"),
            "eta_minutes": field("$.eta_minutes", "bigint"),
            "has_new_fields": F.coalesce(
                F.col("is_good")
                & (
                    F.try_variant_get(pv, "$.courier_position", "variant").isNotNull()
                    | F.try_variant_get(pv, "$.eta_minutes", "variant").isNotNull()
                ),
                F.lit(False),
            ),
        }
    ).drop("_event", "_v")


def repaired_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse lines as :func:`parse_lines` does after undoing what wraps a complete event wrongly.

    In this order: one leading byte-order mark is dropped; an array of one element becomes that
    element; an event time in quotes is read as the number it holds. The line itself stays as it is.
    """
    bare = F.regexp_replace(F.col(value_col), "^\uFEFF", "")
    # Brackets around several values, or none, leave something that is not one value.
    only = F.regexp_extract(bare, r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$", 1)
    opened = F.when(bare.rlike(r"^[ \t\r\n]*\["), only).otherwise(bare)
    return parse_lines(lines.withColumn("_repaired", opened), "_repaired", quoted_times=True).drop("_repaired")


def split_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with no more than storing both kinds takes: events, or the text and file of rejected lines."""
    rejected = [F.when(~F.col("is_good"), F.col(name)).alias(name) for name in ("source_file", "value")]
    return parse_lines(lines).select(*rejected, "is_good", *schemas.STATUS_FLAT_COLUMNS)


def good_events(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The flattened events of the good lines."""
    return parse_lines(lines, value_col).where(F.col("is_good"))


def rejected_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The rejected lines, with all their original columns unchanged."""
    original = lines.columns
    return parse_lines(lines, value_col).where(~F.col("is_good")).select(*original)
