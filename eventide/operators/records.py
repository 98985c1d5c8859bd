"""JSON message records: alerts, students, vehicle passages, values, metrics.

Values are parsed once into Spark's Variant type, which keeps JSON types, so
"a JSON boolean" or "an integer id" is checked as such rather than guessed
from text. Every parser is a projection of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.metrics import decode_metric, json_object
from eventide.functions.text import DIGITS
from eventide.functions.timefmt import epoch_millis_to_ts

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Alert types and the branch each one is routed to.
ALERT_ROUTES = {"MIDDLEWARE": 1, "HEALTH_CHECK": 2, "DOCKER": 3}


def _typed(v: Column, path: str) -> tuple[Column, Column]:
    """The Variant at ``path`` and its JSON type name."""
    node = F.try_variant_get(v, path, "variant")
    return node, F.schema_of_variant(node)


def json_string(v: Column, path: str) -> Column:
    """A JSON string at ``path`` as text; null for any other type."""
    node, kind = _typed(v, path)
    return F.when(kind == "STRING", F.try_variant_get(node, "$", "string"))


def json_text(v: Column, path: str) -> Column:
    """Any JSON scalar at ``path`` as text (numbers in their JSON spelling)."""
    node, kind = _typed(v, path)
    return F.when(kind != "VOID", F.try_variant_get(node, "$", "string"))


# A number, and all that comes before it since the last one: strings as a whole.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(json: Column) -> Column:
    """JSON text with every number in quotes, so that it is read exactly as it is written."""
    return F.regexp_replace(json, _NEXT_NUMBER, '$1"$2"')


def json_integer(v: Column, path: str, digit_strings: bool = False) -> Column:
    """A JSON integer at ``path`` (optionally also a string of digits) as bigint."""
    node, kind = _typed(v, path)
    text = F.try_variant_get(node, "$", "string")
    out = F.when(kind.isin(*_INTEGRAL), F.try_variant_get(node, "$", "bigint"))
    if digit_strings:
        out = out.when((kind == "STRING") & text.rlike(DIGITS), text.try_cast("bigint"))
    return out


def alert_branches(messages: DataFrame) -> DataFrame:
    """Route and kind of every alert message (route null when unroutable).

    ``recover`` is the JSON boolean, missing (or not a boolean) as false.
    """
    v = json_object(F.col("value"))
    alert_type = json_string(v, "$.type")
    route = F.element_at(F.create_map(*[x for k, r in ALERT_ROUTES.items()
                                         for x in (F.lit(k), F.lit(r))]), alert_type)
    node, kind = _typed(v, "$.recover")
    recover = F.coalesce(F.when(kind == "BOOLEAN", F.try_variant_get(node, "$", "boolean")),
                         F.lit(False))
    return messages.select(
        "partition", "offset", alert_type.alias("type"), route.alias("route"),
        recover.alias("recover"),
        F.when(recover, F.lit("recovery")).otherwise(F.lit("alert")).alias("kind"))


def alert_states(messages: DataFrame) -> DataFrame:
    """Type, host and recovery flag of every alert message; null type or host where it has none."""
    v = json_object(F.col("value"))
    node, kind = _typed(v, "$.recover")
    recover = F.when(kind == "BOOLEAN", F.try_variant_get(node, "$", "boolean"))
    return messages.select("partition", "offset", "broker_ts", json_string(v, "$.type").alias("type"),
                           json_string(v, "$.host").alias("host"), F.coalesce(recover, F.lit(False)).alias("recover"))


def route_alerts(messages: DataFrame) -> DataFrame:
    """Route alerts by exact type; split each route into alerts and recoveries.

    Unknown or missing types and malformed JSON get no route and no row.
    """
    return alert_branches(messages).where(F.col("route").isNotNull())


STUDENT_COLUMNS = ["id", "name", "password", "age"]


def parse_students(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Student records with a ``valid`` flag.

    Valid when the value is a JSON object with an integer ``id``; ``name``
    and ``password`` are taken verbatim (spaces kept), ``age`` is a number or
    a digit string, null when null or absent. ``carry`` names extra input
    columns passed through unchanged.
    """
    v = json_object(F.col("value"))
    sid = json_integer(v, "$.id")
    age = json_integer(v, "$.age", digit_strings=True).try_cast("int")
    valid = F.coalesce(v.isNotNull() & sid.isNotNull(), F.lit(False))
    return messages.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "value", valid.alias("valid"),
        F.when(valid, sid).alias("id"), F.when(valid, json_text(v, "$.name")).alias("name"),
        F.when(valid, json_text(v, "$.password")).alias("password"),
        F.when(valid, age).alias("age"), *carry)


def parse_passages(messages: DataFrame) -> DataFrame:
    """Vehicle passages in either key spelling (camelCase first).

    Valid when the value is a JSON object with a passing time made of digits
    (epoch milliseconds, usually as text).
    """
    v = json_object(F.col("value"))
    plate = F.coalesce(json_text(v, "$.plateNo"), json_text(v, "$.plate_no"))
    passing = F.coalesce(json_text(v, "$.passingTime"), json_text(v, "$.passing_time"))
    valid = F.coalesce(v.isNotNull() & passing.rlike(DIGITS), F.lit(False))
    return messages.select(
        "partition", "offset", valid.alias("valid"), F.when(valid, plate).alias("plate_no"),
        F.when(valid, epoch_millis_to_ts(passing.try_cast("bigint"))).alias("passing_ts"),
        *[c for c in ["broker_ts"] if c in messages.columns])


def value_field(text: Column, field: str = "value") -> Column:
    """Text of one field of a JSON object value; null if null or undecodable."""
    return json_text(json_object(text), f"$.{field}")


def decode_metrics(messages: DataFrame) -> DataFrame:
    """Decoded metric messages with a ``valid`` flag (see ``decode_metric``)."""
    cols = decode_metric(F.col("value"))
    return messages.select("topic", "partition", "offset",
                           *[c.alias(n) for n, c in cols.items()],
                           *[c for c in ["value", "broker_ts"] if c in messages.columns])
