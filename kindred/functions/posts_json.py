"""Decoding post messages: UTF-8 JSON objects ``{"tweet_id", "user_id", "text"}``.

A message is accepted when it is a JSON object whose ``tweet_id`` is an
integer and whose ``user_id`` and ``text`` are strings.  Quoted ids, nulls,
missing fields and malformed JSON are rejected with a reason.  The three
fields are read as VARIANT, so that the JSON type of each is checked exactly
(``from_json`` into plain types would coerce a quoted id or a numeric user id).
Other fields are ignored, also where an object repeats them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the id field on the wire.
ID_FIELD = "tweet_id"

REASON_NOT_JSON = "not_json"
REASON_BAD_ID = "bad_id"
REASON_BAD_USER = "bad_user"
REASON_BAD_TEXT = "bad_text"

_CLOSING_MARK = "end of message"
# Only what the JSON standard allows.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_post_json(json_text: Column, id_field: str = ID_FIELD) -> Column:
    """Struct ``(post_id bigint, user_id string, text string, reason string)``.

    ``reason`` is null for an accepted message, otherwise the first failing
    test: ``not_json``, ``bad_id``, ``bad_user`` or ``bad_text``.  The post
    fields are null unless the message is accepted.
    """
    # The parser stops after the first value.  Inside a list with a closing mark, text after the object is an error
    # or pushes the mark from its place.
    listed = F.from_json(F.concat(F.lit("["), json_text, F.lit(f', "{_CLOSING_MARK}"]')), "array<string>", _STRICT)
    is_obj = F.coalesce((F.get(listed, F.lit(1)) == _CLOSING_MARK) & json_text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    v = F.from_json(json_text, f"`{id_field}` variant, user_id variant, text variant", _STRICT)
    id_t, user_t, text_t = (F.schema_of_variant(v[name]) for name in (id_field, "user_id", "text"))
    reason = (
        F.when(~is_obj, F.lit(REASON_NOT_JSON))
        .when(F.coalesce(id_t != "BIGINT", F.lit(True)), F.lit(REASON_BAD_ID))
        .when(F.coalesce(user_t != "STRING", F.lit(True)), F.lit(REASON_BAD_USER))
        .when(F.coalesce(text_t != "STRING", F.lit(True)), F.lit(REASON_BAD_TEXT))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, F.variant_get(v[id_field], "$", "bigint")).alias("post_id"),
        F.when(ok, F.variant_get(v["user_id"], "$", "string")).alias("user_id"),
        F.when(ok, F.variant_get(v["text"], "$", "string")).alias("text"),
        reason.alias("reason"),
    )


def utf8_text(value: Column) -> Column:
    """Binary message value as text, invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
