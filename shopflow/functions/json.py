"""JSON record text: validation, decoding by a wire schema, encoding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.text import strip_backslashes
from shopflow.operators.once import once

# Field of the element written behind a text; see _only_element.
END = "_end"
OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_element(text: Column, element: T.DataType, end: Callable[[Column], Column],
                  use: Callable[[Column], Column] = lambda value: value) -> Column:
    """``use`` of ``text`` read as one JSON value of type ``element``; null for any other text.

    A JSON reader stops after the first value, whatever follows. Here the text
    is the first element of an array and an object with the text's own hash is
    the second. The array has just these two elements only if the text is one
    value: text that adds elements makes it longer, and text that closes the
    array early would have to hold its own hash. ``end`` takes the hash from
    the second element.
    """
    own = F.xxhash64(text)
    wrapped = F.concat(F.lit('{"value":['), text, F.lit(f',{{"{END}":'), own.cast("string"), F.lit("}]}"))
    read = F.from_json(wrapped, T.StructType([T.StructField("value", T.ArrayType(element))]), OPTIONS)["value"]
    single = lambda r: (F.size(r) == 2) & (end(F.get(r, 1)) == own) & F.get(r, 0).isNotNull()
    return once(read, lambda r: F.when(single(r), use(F.get(r, 0))))


def _parse_whole(text: Column, fields: list[T.StructField]) -> Column:
    """The one JSON object that ``text`` is, as a struct; null for any other text."""
    kept = lambda e: F.struct(*[e[f.name].alias(f.name) for f in fields]) if fields else e
    return _only_element(text, T.StructType([*fields, T.StructField(END, T.LongType())]), lambda e: e[END], kept)


def parse_object(text: Column, names) -> Column:
    """Parse the text of one JSON object into a struct of text fields.

    Every field is read as text: JSON numbers keep their token text and
    nested values their JSON text, so typing happens afterwards. Text that is
    not exactly one JSON object gives null.
    """
    return _parse_whole(text, [T.StructField(n, T.StringType()) for n in names])


def is_object(parsed: Column) -> Column:
    """True when ``parse_object`` read one JSON object."""
    return parsed.isNotNull()


def parse_with_retry(text: Column, names) -> Column:
    """Parse as is; only if that fails, parse again with backslashes removed.

    Returns a struct: ``attempt`` is 1 for a first-try parse (the text is never
    altered, so valid escapes survive), 2 for a parse after the repair, 0 when
    both fail; ``record`` is the parsed struct or null.
    """
    outcome = lambda attempt, record: F.struct(attempt.alias("attempt"), record.alias("record"))
    second = once(parse_object(strip_backslashes(text), names), lambda r: outcome(F.when(is_object(r), 2).otherwise(0), r))
    return once(parse_object(text, names), lambda r: F.when(is_object(r), outcome(F.lit(1), r)).otherwise(second))


def to_json_keep_nulls(struct_col: Column) -> Column:
    """JSON object text of a struct, writing null fields as JSON null."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def parse_numbers(text: Column, names) -> Column:
    """Parse the named fields as JSON numbers (doubles).

    A field holding anything but a number (or null) comes back null while the
    others keep their values, so comparing with ``parse_object`` tells numbers
    from strings.
    """
    return _parse_whole(text, [T.StructField(n, T.DoubleType()) for n in names])


def json_string_field(variant: Column, name: str) -> Column:
    """A top-level field of a parsed VARIANT when it is a JSON string, else null."""
    field = F.variant_get(variant, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(variant, f"$.{name}", "string"))


def parse_product_lines(text: Column) -> Column:
    """The lines of a booking's product text: an array of product_id, quantity and item_price.

    A field that is not a number, or not a whole one where ids and quantities
    are asked for, is null, and so are all fields of an element that is no
    object. Text that is not one JSON array gives null.
    """
    number = lambda v, name: F.when(F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
                                    F.try_variant_get(v, f"$.{name}", "double"))
    whole = lambda c: F.when(c == F.floor(c), c.try_cast("bigint"))
    lines = lambda array: F.transform(F.try_variant_get(array, "$", "array<variant>"), lambda v: F.struct(
        whole(number(v, "product_id")).alias("product_id"), whole(number(v, "quantity")).alias("quantity"),
        number(v, "item_price").alias("item_price")))
    return _only_element(text, T.VariantType(), lambda e: F.try_variant_get(e, f"$.{END}", "bigint"), lines)
