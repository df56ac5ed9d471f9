"""Strict, lossless JSON parsing with Spark's built-in parser.

By default, ``from_json`` ignores content after the first value, accepts an object where an array is expected and
converts numbers through a double, which loses precision. These functions preprocess the text to prevent all
three. They run entirely in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_END_MARKER = "end_of_envelope_5f0c9a"
_CORRUPT_RECORD_COLUMN = "fault_in_envelope_5f0c9a"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# A quote after a word character can only close a string, so this never matches inside one. Integers
# already parse losslessly, except for negative zero.
_LOSSY_NUMBER_MEMBER = rf'"(?<=\w")\s*+:\s*+(?=-0|-?\d++[.eE])({_NUMBER})'
# A value that needs no unescaping.
_PLAIN_VALUE = rf'"[^"\\\x00-\x1f]*+"|{_NUMBER}|null'
# \G anchors each match to the end of the previous one, so opening and closing quotes stay paired.
_UP_TO_STRING = rf'\G([^"]*+")({_STRING_BODY}")'
_TOKEN = rf'{_STRING}|[\[\]{{}}]|[^"\[\]{{}}]++'

_STRING_TAG = "s"
_MEMBERS_TYPE = MapType(StringType(), StringType())


def parse_document(text: Column, schema: DataType) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``; return null for any other input.

    The text is wrapped in an envelope whose last member is only reached if there is no trailing content. The
    envelope's corrupt-record field exposes errors that the parser would otherwise ignore.
    """
    envelope_schema = (
        StructType()
        .add("values", ArrayType(schema))
        .add(_END_MARKER, StringType())
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped = F.concat(F.lit('{"values":['), text, F.lit(f'],"{_END_MARKER}":""}}'))

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed[_END_MARKER].isNotNull()
            & parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (F.size(parsed["values"]) == 1)
        )
        return F.when(is_valid, F.get(parsed["values"], 0))

    return _bind_once(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def extract_raw_fields(text: Column, schema: StructType) -> Column:
    """Extract the top-level fields in ``schema`` from one JSON object as a struct; return null for any other input.

    Strings are unescaped. Numbers, booleans, arrays and objects keep their original text. The schema must have
    at least two fields, whose names may contain only letters, digits and underscores.

    Most objects have exactly the declared fields, in order and with plain values. A regex fast path extracts those
    at a third of the cost of parsing them.
    """
    members = ", ?".join(f'"{name}": ?({_PLAIN_VALUE})' for name in schema.names)
    replacement = "\n".join(f"${i + 1}" for i in range(len(schema)))
    plain_values = F.split(
        F.regexp_replace(text, rf"\A\{{{members}\}}\z", replacement), "\n"
    )

    def build_struct(values: Column) -> Column:
        unquoted = (
            F.when(values[i] != "null", F.btrim(values[i], F.lit('"')))
            for i in range(len(schema))
        )
        plain_struct = F.struct(
            *(value.alias(name) for value, name in zip(unquoted, schema.names))
        )
        is_plain = (F.size(values) == len(schema)) & ~text.contains("\n")
        return F.when(is_plain, plain_struct).otherwise(_parse_fields(text, schema))

    return _bind_once(plain_values, build_struct)


def _parse_fields(text: Column, schema: StructType) -> Column:
    def parse(document: Column) -> Column:
        return parse_document(
            F.regexp_replace(document, _LOSSY_NUMBER_MEMBER, '":"$1"'), schema
        )

    def reparse_if_nested(parsed: Column) -> Column:
        joined = F.concat_ws("", *(parsed[name] for name in schema.names))
        return F.when(
            joined.contains("{") | joined.contains("["),
            parse(_quote_nested_values(text)),
        ).otherwise(parsed)

    return _bind_once(parse(text), reparse_if_nested)


def parse_object_members(text: Column) -> Column:
    """Parse one JSON object into its members, preserving order and duplicate keys; return null for any other input.

    Each member is a struct of ``name`` and ``value``. Read the value with ``value_type``, ``scalar_text`` or
    ``parse_string_array``.
    """
    return _to_member_structs(parse_document(_tag_strings(text), _MEMBERS_TYPE))


def parse_object_array(text: Column) -> Column:
    """Parse one JSON array of objects, each as in ``parse_object_members``; return null for any other input."""
    return _bind_once(
        parse_document(_tag_strings(text), ArrayType(_MEMBERS_TYPE)),
        lambda objects: F.when(
            F.forall(objects, F.isnotnull), F.transform(objects, _to_member_structs)
        ),
    )


def value_type(value: Column) -> Column:
    """Return the JSON type of a member's value: string, number, boolean, null, array or object."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def scalar_text(value: Column) -> Column:
    """Return a member's string, number or boolean value as text, or null for other types."""
    first_char = F.substring(value, 1, 1)
    return F.when(first_char == _STRING_TAG, _strip_tag(value)).when(
        ~first_char.isin("[", "{"), value
    )


def parse_string_array(value: Column) -> Column:
    """Parse a member's value as an array of nullable strings; return null for any other value."""
    elements = F.from_json(
        F.when(value.startswith("["), value), ArrayType(StringType())
    )
    is_string_array = F.forall(
        elements, lambda element: value_type(element).isin("string", "null")
    )
    return F.when(is_string_array, F.transform(elements, scalar_text))


def _bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _tag_strings(text: Column) -> Column:
    """Prefix every JSON string with a tag to distinguish ``"1"`` from ``1`` after both are parsed as text."""
    return F.regexp_replace(text, _UP_TO_STRING, f"$1{_STRING_TAG}$2")


def _strip_tag(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_TAG) + 1))


def _to_member_structs(members: Column) -> Column:
    return F.transform(
        F.map_entries(members),
        lambda member: F.struct(
            _strip_tag(member["key"]).alias("name"), member["value"].alias("value")
        ),
    )


def _quote_nested_values(text: Column) -> Column:
    """Replace each nested array or object in a valid JSON object with a string holding its original text."""

    def append_token(acc: Column, token: Column) -> Column:
        depth_before = acc["depth"]
        depth_after = depth_before + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        escaped = F.regexp_replace(
            F.regexp_replace(token, r'["\\]', r"\\$0"), r"\t", r"\\t"
        )
        fragment = (
            F.when(
                (depth_before == 1) & (depth_after == 2), F.concat(F.lit('"'), token)
            )
            .when((depth_before == 2) & (depth_after == 1), F.concat(token, F.lit('"')))
            .when(depth_after > 1, escaped)
            .otherwise(token)
        )
        return F.struct(
            depth_after.alias("depth"), F.concat(acc["text"], fragment).alias("text")
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return F.aggregate(
        tokens, F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")), append_token
    )["text"]
