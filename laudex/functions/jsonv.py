"""Column expressions for model replies: the JSON span, a strict parse, and typed reads.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation
with no Python in the task. A reply is parsed once into a ``VARIANT``; every later read is a
path lookup on that binary value.

Strict validity: Spark's ``try_parse_json`` already rejects ``NaN``, single quotes, trailing
commas, comments, leading zeros and repeated keys, but it ignores text after the first value.
Wrapping the span as ``[<span>, "<end mark>"]`` closes that gap: the wrapped text parses to an array
of the value and the mark only when the span is exactly one JSON value. A ``]`` that closes the
array early leaves the mark out. The mark is made from the span's checksum, so no span can hold its own.

Type tests use ``schema_of_variant``, whose result names the JSON type (``STRING``,
``BOOLEAN``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``ARRAY<...>``, ``OBJECT<...>``, ``VOID``
for JSON null). ``try_variant_get`` alone is not enough because it coerces ``"0.9"`` to a
number and truncates ``1.5`` to an int.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four separators U+001C..U+001F, which Python's str.isspace also
# treats as white space.
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"
# Leading or trailing white space of the same class, for a Unicode-aware trim.
EDGE_SPACE_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def is_blank(text: Column) -> Column:
    """True when the text is null, empty or only white space; never null."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def unicode_trim(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def json_span(text: Column) -> Column:
    """Text from the first ``{`` to the last ``}``, both kept; null when there is no such pair.

    Positions count characters. ``substring_index`` looks for the last brace from the end, so it reads
    little more than what follows it, without the backtracking a greedy regular expression can fall into.
    """
    first = F.instr(text, "{")
    # Without a closing brace, all of the text follows "the last one", and its position is 0.
    last = F.length(text) - F.length(F.substring_index(text, "}", -1))
    return F.when((first > 0) & (last > first), text.substr(first, last - first + 1))


def _end_mark(span: Column) -> Column:
    """A text that the span itself can't contain: its own checksum."""
    return F.concat(F.lit("fim "), F.xxhash64(span).cast("string"))


def wrapped_parse(span: Column) -> Column:
    """The span and an end mark in one array, parsed as a variant; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), span, F.lit(',"'), _end_mark(span), F.lit('"]')))


def strict_doc(wrapped: Column, span: Column) -> Column:
    """The single JSON value inside a span's :func:`wrapped_parse` result; null unless exactly one."""
    one = F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == _end_mark(span), F.lit(False))
    last = F.variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(wrapped.isNotNull() & one & last, F.variant_get(wrapped, "$[0]", "variant"))


def path_of(keys: tuple[str, ...] | list[str]) -> str:
    """A ``$``-rooted JSON path for plain template keys."""
    return "$" + "".join(f".{k}" for k in keys)


def at(v: Column, *keys: str) -> Column:
    """Variant at a key path below ``v``; SQL null when a step is missing or not an object."""
    if not keys:
        return v
    return F.variant_get(v, path_of(keys), "variant")


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    """The path exists and holds something other than JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_json_null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(vtype(v) == "BOOLEAN", F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(vtype(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_whole(v: Column) -> Column:
    """A JSON number with no fractional part that fits an int."""
    d = F.try_variant_get(v, "$", "double")
    return is_number(v) & (d == F.floor(d)) & d.between(-2147483648, 2147483647)


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def as_string(v: Column) -> Column:
    """A JSON string's value; null for anything else."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_scalar_text(v: Column) -> Column:
    """A string's value as written, or a number's or boolean's JSON text; null otherwise.

    A parsed number keeps its value and whether it was written with a fraction, so ``4.0`` is not
    ``4``; further closing zeros are lost.
    """
    text = F.try_variant_get(v, "$", "string")
    fraction = vtype(v).rlike(r"^DECIMAL\(\d+,0\)$") & ~text.contains(".")
    text = F.when(fraction, F.concat(text, F.lit(".0"))).otherwise(text)
    return F.when(is_string(v) | is_number(v) | is_boolean(v), text)


def as_boolean(v: Column) -> Column:
    return F.when(is_boolean(v), F.try_variant_get(v, "$", "boolean"))


def as_double(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_int(v: Column) -> Column:
    return F.when(is_whole(v), F.try_variant_get(v, "$", "double").cast("int"))


def as_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_string_array(v: Column) -> Column:
    """A JSON array whose elements are all strings; null for anything else."""
    arr = as_array(v)
    return F.when(
        F.forall(arr, lambda e: is_string(e)),
        F.transform(arr, lambda e: F.try_variant_get(e, "$", "string")),
    )


def compact(v: Column) -> Column:
    """Compact JSON text of a variant; null when the path is missing."""
    return F.to_json(v)


def fenced(df, columns: dict):
    """Add ``columns`` through a one-row generator, so the optimizer cannot inline them.

    Predicate pushdown substitutes a projected expression into every filter that reads it;
    for a JSON parse read by many derived fields that would repeat the parse many times per
    row. Columns produced by ``inline`` are generator outputs, so filters on them stay above
    the generator and each expression is evaluated once per row.
    """
    from pyspark.sql import functions as F

    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(packed))
