"""Text, binary and JSON column functions.

All of them are built-in Spark expressions, so they run inside the JVM next to the scan; no
row ever goes through Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import INVOICE

#: Texts that only lenient parsers take for JSON give NULLs.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def binary_to_string(col: Column | str) -> Column:
    """UTF-8 bytes to text. Invalid byte sequences become U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def raw_text(col: Column | str) -> Column:
    """Bytes reinterpreted as text without validation (cheap; for parsing only)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(value)`` with ``value`` computed once per row, however often ``fn`` uses it."""
    return F.transform(F.array(value), fn)[0]


def _listed(text: Column) -> Column:
    """The text inside a JSON array. A parser reads only the first document of a text; in an
    array, anything after it is an error or a second element."""
    return F.concat(F.lit("["), text, F.lit("]"))


def parse_invoice(text: Column) -> Column:
    """Parse invoice JSON text under the fixed invoice schema.

    Permissive: a field whose JSON type does not fit its column is NULL on its own; text that is
    not one JSON object gives NULL. Names match case-sensitively and unknown fields are ignored.
    """
    return once(F.from_json(_listed(text), T.ArrayType(INVOICE), STRICT), lambda found: F.when(F.size(found) == 1, found[0]))


def json_fields(text: Column) -> Column:
    """The members of one JSON object as a map: a string's own text, the JSON text of other values, NULL for null."""
    return once(F.from_json(_listed(text), "array<map<string, string>>", STRICT), lambda found: F.when(F.size(found) == 1, found[0]))


def json_doc(text: Column) -> Column:
    """JSON text to a VARIANT, or NULL when the text is not one JSON document."""
    at = lambda found, i: F.try_variant_get(found, f"$[{i}]", "variant")
    return once(F.try_parse_json(_listed(text)), lambda found: F.when(at(found, 1).isNull(), at(found, 0)))


def kind_of_schema(schema: Column, is_null: Column) -> Column:
    """JSON kind from a VARIANT's ``schema_of_variant`` text and its ``is_variant_null`` flag:
    OBJECT, ARRAY, STRING, INTEGER, NUMBER, BOOLEAN or NULL (SQL NULL for a missing value)."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(is_null, F.lit("NULL"))
        .when(schema.startswith("OBJECT"), F.lit("OBJECT"))
        .when(schema.startswith("ARRAY"), F.lit("ARRAY"))
        .when(schema == "STRING", F.lit("STRING"))
        .when(schema == "BOOLEAN", F.lit("BOOLEAN"))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("INTEGER"))
        .otherwise(F.lit("NUMBER"))
    )


def json_kind(variant: Column) -> Column:
    """JSON kind of a VARIANT value (see ``kind_of_schema``)."""
    return kind_of_schema(F.schema_of_variant(variant), F.is_variant_null(variant))


def with_json_kinds(df: DataFrame, text: Column, fields: list[str], prefix: str = "_kind_") -> DataFrame:
    """Add the JSON kind of the whole text (``<prefix>``) and of each top-level field
    (``<prefix><field>``). The text is parsed once; each step is its own projection so the
    parse is not repeated per field."""
    df = df.withColumn("_doc", json_doc(text))
    df = df.withColumns(
        {"_m_": F.col("_doc"), **{f"_m_{f}": json_member(F.col("_doc"), f) for f in fields}}
    )
    members = ["_m_", *[f"_m_{f}" for f in fields]]
    df = df.withColumns(
        {f"_s{m}": F.schema_of_variant(F.col(m)) for m in members}
        | {f"_n{m}": F.is_variant_null(F.col(m)) for m in members}
    )
    names = {"_m_": prefix, **{f"_m_{f}": f"{prefix}{f}" for f in fields}}
    df = df.withColumns({names[m]: kind_of_schema(F.col(f"_s{m}"), F.col(f"_n{m}")) for m in members})
    return df.drop("_doc", *members, *[f"_s{m}" for m in members], *[f"_n{m}" for m in members])


def json_member(doc: Column, name: str) -> Column:
    """Top-level member ``name`` of a VARIANT object (SQL NULL when absent)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def string_member(doc: Column, name: str) -> Column:
    """Top-level member ``name`` of a VARIANT object as text, or NULL if it is not a JSON string."""
    return once(json_member(doc, name), lambda member: F.when(json_kind(member) == "STRING", member.cast("string")))


def json_string_field(text: Column, name: str, allow_numbers: bool = False) -> Column:
    """Top-level field of a JSON object as text, or NULL.

    The text must be one JSON object (surrounding white space allowed) and the field a JSON
    string; with ``allow_numbers`` a JSON number also counts.
    """
    if not allow_numbers:
        return string_member(json_doc(text), name)
    as_text = F.from_json(text, T.StructType([T.StructField(name, T.StringType())]))[name]
    kind = json_kind(json_member(json_doc(text), name))
    return F.when(kind.isin("STRING", "INTEGER", "NUMBER"), as_text)
