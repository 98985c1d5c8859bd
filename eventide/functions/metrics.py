"""Decoding and encoding of JSON metric messages.

A metric is ``{"name", "timestamp" (epoch ms), "fields": {...}, "tags": {...}}``.
Decoding goes through Spark's Variant type, which keeps JSON types: a name
must really be a JSON string, and a timestamp a JSON number or a string of
digits, rather than whatever text the value happens to stringify to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import DIGITS

from eventide.functions.timefmt import epoch_millis_to_ts

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Numbers written with a point or an exponent; parts of a millisecond are cut off.
_FRACTIONAL = "^(DECIMAL|DOUBLE|FLOAT)"

def json_object(text: Column) -> Column:
    """The parsed JSON value when ``text`` is a JSON object, else null."""
    parsed = F.try_parse_json(text)
    return F.when(F.ltrim(text, F.lit(" \t\n\r")).startswith("{") & parsed.isNotNull(), parsed)


def decode_metric(text: Column) -> dict[str, Column]:
    """Column expressions for ``valid, name, event_ts, fields, tags``.

    Invalid messages (not a JSON object, no string name, no or non-numeric
    timestamp) get ``valid`` false and null decoded columns. Missing
    ``fields`` or ``tags`` objects decode as empty maps.
    """
    obj = json_object(text)
    name_v = F.try_variant_get(obj, "$.name", "variant")
    ts_v = F.try_variant_get(obj, "$.timestamp", "variant")
    ts_type = F.schema_of_variant(ts_v)
    ts_text = F.try_variant_get(ts_v, "$", "string")
    millis = (F.when(ts_type.isin(*_INTEGRAL), F.try_variant_get(ts_v, "$", "bigint"))
              .when(ts_type.rlike(_FRACTIONAL), F.try_variant_get(ts_v, "$", "double").try_cast("bigint"))
              .when((ts_type == "STRING") & ts_text.rlike(DIGITS), ts_text.try_cast("bigint")))
    name = F.when(F.schema_of_variant(name_v) == "STRING", F.try_variant_get(name_v, "$", "string"))
    valid = F.coalesce(obj.isNotNull() & name.isNotNull() & millis.isNotNull(), F.lit(False))
    empty_num = F.create_map().cast("map<string,double>")
    empty_txt = F.create_map().cast("map<string,string>")
    fields = F.coalesce(F.try_variant_get(obj, "$.fields", "map<string,double>"), empty_num)
    tags = F.coalesce(F.try_variant_get(obj, "$.tags", "map<string,string>"), empty_txt)
    return {
        "valid": valid,
        "name": F.when(valid, name),
        "event_ts": F.when(valid, epoch_millis_to_ts(millis)),
        "fields": F.when(valid, fields),
        "tags": F.when(valid, tags),
    }


def metric_json(name: Column, event_ts: Column, fields: Column, tags: Column) -> Column:
    """A metric as JSON text; keys holding null are left out."""
    return F.to_json(F.struct(name.alias("name"), F.unix_millis(event_ts).alias("timestamp"),
                              fields.alias("fields"), tags.alias("tags")))
