"""Decoding and encoding keyed JSON messages.

A message is a topic record ``key BINARY, value BINARY`` plus its envelope
(topic, partition, offset, timestamp). A value is decodable when it is
non-null, valid UTF-8 and one JSON object; everything else is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a tagged post message.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("sendTime", T.StringType()),
        T.StructField("sendTimePersian", T.StringType()),
        T.StructField("senderName", T.StringType()),
        T.StructField("senderUsername", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)

ENVELOPE = ["topic", "partition", "offset", "timestamp"]


def value_text(column: str = "value") -> Column:
    """The message value as text (bytes taken as UTF-8)."""
    return F.col(column).cast("string")


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Whether text is exactly one JSON object, with nothing after it.

    The text is read once as the element of an array and once as the field of
    an object. Stray closing brackets pass one of these but never both.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", _STRICT)["v"]
    return F.coalesce(field.startswith("{") & (F.size(element) == 1), F.lit(False))


def with_decoded(messages: DataFrame, schema: T.StructType, column: str = "value",
                 into: str = "_msg") -> DataFrame:
    """Add the parsed value as struct ``into`` and a ``_decodable`` flag.

    The flag judges the form only; a field whose type does not fit is null.
    """
    text = value_text(column)
    valid = F.coalesce(F.expr(f"is_valid_utf8(cast(`{column}` as string))"), F.lit(False))
    return messages.withColumn(into, F.from_json(text, schema)).withColumn("_decodable", valid & is_json_object(text))


def decode_messages(messages: DataFrame, schema: T.StructType = POST_SCHEMA,
                    keep: list[str] | None = None, column: str = "value") -> DataFrame:
    """Decodable messages only, the schema's fields as columns.

    ``keep`` lists envelope columns to carry along (default: topic, partition,
    offset, timestamp). The key is discarded; unknown JSON fields are ignored.
    """
    keep = ENVELOPE if keep is None else keep
    decoded = with_decoded(messages, schema, column)
    fields = [F.col(f"_msg.{f.name}").alias(f.name) for f in schema.fields]
    return decoded.where("_decodable").select(*[F.col(c) for c in keep], *fields)


def message_rejects(messages: DataFrame, schema: T.StructType = POST_SCHEMA,
                    column: str = "value") -> DataFrame:
    """Messages whose value is null, not UTF-8 or not one JSON object.

    Invalid bytes are replaced by U+FFFD in the returned text.
    """
    decoded = with_decoded(messages, schema, column)
    return decoded.where(~F.col("_decodable")).select(
        *ENVELOPE,
        F.expr(f"make_valid_utf8(cast(`{column}` as string))").alias("value"),
    )


def encode_messages(df: DataFrame, key: str = "id", value_columns: list[str] | None = None) -> DataFrame:
    """Pack columns into a keyed message: ``key STRING, value STRING`` (JSON)."""
    cols = value_columns or df.columns
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"),
    )


def fill_defaults(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null scalars become ``""`` and null arrays ``[]`` so no JSON key is lost.

    Scalars are cast to text first, so timestamps and numbers never meet an
    empty-string literal of another type.
    """
    out = []
    for field in df.schema.fields:
        if columns is not None and field.name not in columns:
            out.append(F.col(field.name))
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            out.append(F.coalesce(c, F.array().cast(field.dataType)).alias(field.name))
        else:
            out.append(F.coalesce(c.cast("string"), F.lit("")).alias(field.name))
    return df.select(*out)
