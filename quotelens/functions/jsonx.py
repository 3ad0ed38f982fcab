"""JSON helpers built on Spark's variant type.

``whole_json_object`` accepts a text only when all of it is one JSON object without repeated
keys: the text is parsed as the single element of a JSON array, so trailing text or a second
value makes the parse fail instead of being ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_json_object(text: Column) -> Column:
    """Variant of the object when ``text`` is exactly one JSON object, else NULL."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.try_parse_json(wrapped)
    first = F.try_variant_get(parsed, "$[0]", "variant")
    single = F.json_array_length(wrapped) == 1
    is_object = F.schema_of_variant(first).startswith("OBJECT<")
    return F.when(single & is_object, first)


def field(obj: Column, name: str) -> Column:
    """The variant value of one key (NULL when the key is absent)."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Spark's name of the JSON value's type: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL when the key is absent."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_json_number(value: Column) -> Column:
    t = json_type(value)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL("), F.lit(False))


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def raw_values(text: Column) -> Column:
    """Map from key to the value's JSON text (strings unquoted), keys in document order."""
    return F.from_json(text, "map<string,string>")


def object_entries(text: Column) -> Column:
    """Key/value entries (value as variant) of a text that is wholly one JSON object, in
    document order with repeated keys kept; NULL for anything else (prose prefix, truncated,
    array, scalar, NULL)."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    entries = F.map_entries(F.from_json(text, "map<string,variant>"))
    return F.when(F.json_array_length(wrapped) == 1, entries)


def last_value(entries: Column, key: str) -> Column:
    """Variant value of the last entry named ``key`` (a repeated key's last value counts)."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(-1))["value"]


def value_text(value: Column) -> Column:
    """A string value as is; any other value as its JSON text."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).otherwise(
        F.to_json(value))


def distinct_key_values(entries: Column) -> Column:
    """Values per distinct key, keys in first-seen order, each with its last value."""
    keys = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.transform(keys, lambda k: F.try_element_at(F.filter(entries, lambda e: e["key"] == k), F.lit(-1))["value"])


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer may copy a projected expression into every filter and projection above it;
    for a JSON parse that multiplies the most expensive work of a job. Producing the values
    through a one-row ``inline`` generator keeps them as stored columns: filters on them stay
    above the generator and read the computed value.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return df.select("*", F.inline(packed))
