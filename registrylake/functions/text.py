"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrylake.functions.keys import col_

# Unicode whitespace and separator characters (the Unicode White_Space set, which
# already holds every space separator), less the plain space: tab, line feed, vertical
# tab, form feed, carriage return, next line, no-break space, ogham space mark, en quad
# through hair space, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
_WS_OTHER = (
    "\t\n\x0b\x0c\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
#: First bytes, in UTF-8, of the characters U+2000 to U+203F, to which most of these belong.
_GENERAL_PUNCTUATION = b"\xe2\x80"


def clean_upper(c) -> Column:
    """Upper-case, then remove leading and trailing ASCII spaces (tabs and no-break spaces
    stay), as the staged name and address columns are defined."""
    return F.trim(F.upper(col_(c)))


def clean_lower(c) -> Column:
    """Lower-case, then remove leading and trailing ASCII spaces (e-mail)."""
    return F.trim(F.lower(col_(c)))


def collapse_whitespace(c) -> Column:
    """Each maximal run of Unicode whitespace becomes one space; outer whitespace goes.
    NULL stays NULL and '' stays ''.

    Every whitespace character is first mapped to a plain space with a character
    translation; only values that then hold a double space pay for a regular expression.
    """
    spaced = F.translate(col_(c), _WS_OTHER, " " * len(_WS_OTHER))
    single = F.when(F.instr(spaced, "  ") > 0, F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)
    return F.trim(single)


def normalize_strings(c: Column, data_type: T.DataType) -> Column:
    """Apply :func:`collapse_whitespace` to every string value at any depth of a value of
    ``data_type``; field names, order and non-string values are kept."""
    if isinstance(data_type, T.StringType):
        return collapse_whitespace(c)
    if isinstance(data_type, T.StructType):
        fields = [
            normalize_strings(c.getField(f.name), f.dataType).alias(f.name)
            for f in data_type.fields
        ]
        return F.when(c.isNull(), F.lit(None).cast(data_type)).otherwise(F.struct(*fields))
    if isinstance(data_type, T.ArrayType):
        return F.transform(c, lambda x: normalize_strings(x, data_type.elementType))
    return c


def is_json_object(c) -> Column:
    """Whether the text is exactly one JSON object, white space around it allowed. A repeated
    field name makes it malformed.

    The JSON parser ignores what follows the first value. Inside brackets and as a field's value
    it does not, and nothing but a single value fits both places."""
    in_array = F.try_parse_json(F.concat(F.lit("["), col_(c), F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), col_(c), F.lit("}")))
    opens = col_(c).rlike(r"^[ \t\r\n]*\{")
    return F.coalesce(opens & in_array.isNotNull() & in_object.isNotNull(), F.lit(False))


def normalize_json(c, path: str = "$") -> Column:
    """The object at ``path`` of a JSON text, compact, with every field in its order and type;
    white space inside strings is collapsed as in :func:`collapse_whitespace`."""
    return collapse_json_whitespace(F.get_json_object(col_(c), path))


def collapse_json_whitespace(c) -> Column:
    """White space inside the strings of a compact JSON text, collapsed as in :func:`collapse_whitespace`.

    Only text that holds an escape, a double space, a space beside a quote or white space other than the
    plain space pays for the replacements, which cost more than parsing."""
    compact = col_(c)
    # Compact JSON has white space only in strings, where control characters are escaped.
    plain = F.regexp_replace(compact, r"((?<!\\)(?:\\\\)*)\\(?:[tnfr]|u000[bB])", "$1 ")
    single = F.regexp_replace(F.translate(plain, _WS_OTHER, " " * len(_WS_OTHER)), " {2,}", " ")
    opened = F.regexp_replace(single, r'((?<!\\)(?:\\\\)*)" ', '$1"')
    suspect = F.contains(compact.cast("binary"), F.lit(_GENERAL_PUNCTUATION))
    for found in ("\\", "  ", ' "', '" ', *(c for c in _WS_OTHER if not c.encode().startswith(_GENERAL_PUNCTUATION))):
        suspect |= compact.contains(found)
    return F.when(suspect, F.replace(opened, F.lit(' "'), F.lit('"'))).otherwise(compact)


def normalize_frame_strings(df):
    """Whitespace-normalise every string value of every column of ``df``."""
    return df.select(
        *[normalize_strings(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
          for f in df.schema.fields]
    )
