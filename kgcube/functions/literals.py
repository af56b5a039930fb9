"""Canonical value forms of typed literals.

A literal keeps its text unless its lexical form is valid for its datatype,
in which case the text becomes the canonical form of the value:

* integer types: optional ``-`` then digits without leading zeros;
* ``xsd:decimal``: no ``+``, no superfluous zeros, a digit on each side of ``.``;
* ``xsd:double`` / ``xsd:float``: the shortest digits of the value, plain for
  0.001 <= |v| < 10^7 and in ``d.dddE±n`` form otherwise;
* ``xsd:boolean``: ``1`` and ``0`` become ``true`` and ``false``.

All work is done with JVM string and cast expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgcube.schema import LITERAL, XSD, XSD_BOOLEAN, XSD_DECIMAL, XSD_DOUBLE, XSD_FLOAT

# Integer datatypes of XML Schema with their inclusive bounds (None = unbounded).
INTEGER_TYPE_BOUNDS = {
    "integer": (None, None),
    "long": (-(2**63), 2**63 - 1),
    "int": (-(2**31), 2**31 - 1),
    "short": (-32768, 32767),
    "byte": (-128, 127),
    "nonNegativeInteger": (0, None),
    "positiveInteger": (1, None),
    "nonPositiveInteger": (None, 0),
    "negativeInteger": (None, -1),
    "unsignedLong": (0, 2**64 - 1),
    "unsignedInt": (0, 2**32 - 1),
    "unsignedShort": (0, 65535),
    "unsignedByte": (0, 255),
}

_INT_RE = r"^([+-]?)0*([0-9]+)\z"
_DEC_RE = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?\z"
_DEC_VALID = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DOUBLE_VALID = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _canonical_integer(o: Column, local: Column) -> Column:
    sign = F.regexp_extract(o, _INT_RE, 1)
    digits = F.regexp_extract(o, _INT_RE, 2)
    negative = (sign == F.lit("-")) & (digits != F.lit("0"))
    text = F.when(negative, F.concat(F.lit("-"), digits)).otherwise(digits)
    value, zero = text.try_cast("decimal(38,0)"), digits == F.lit("0")
    # A bound on one side lies at zero or one from it, so the sign decides whatever the number of digits.
    one_sided = {(0, None): ~negative, (1, None): ~negative & ~zero, (None, 0): negative | zero, (None, -1): negative, (None, None): F.lit(True)}
    in_range = F.lit(None).cast("boolean")
    for name, (lo, hi) in INTEGER_TYPE_BOUNDS.items():
        cond = one_sided.get((lo, hi))
        if cond is None:
            cond = F.coalesce(value.between(F.lit(str(lo)).cast("decimal(38,0)"), F.lit(str(hi)).cast("decimal(38,0)")), F.lit(False))
        in_range = F.when(local == F.lit(name), cond).otherwise(in_range)
    return F.when(o.rlike(_INT_RE) & in_range, text)


def _canonical_decimal(o: Column) -> Column:
    sign = F.regexp_extract(o, _DEC_RE, 1)
    int_part = F.regexp_replace(F.regexp_extract(o, _DEC_RE, 2), r"^0+", "")
    frac_part = F.regexp_replace(F.regexp_extract(o, _DEC_RE, 3), r"0+$", "")
    int_part = F.when(int_part == F.lit(""), F.lit("0")).otherwise(int_part)
    frac_part = F.when(frac_part == F.lit(""), F.lit("0")).otherwise(frac_part)
    zero = (int_part == F.lit("0")) & (frac_part == F.lit("0"))
    body = F.concat(int_part, F.lit("."), frac_part)
    text = F.when((sign == F.lit("-")) & ~zero, F.concat(F.lit("-"), body)).otherwise(body)
    return F.when(o.rlike(_DEC_VALID), text)


_SCI = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"


def _shortest_text(column: str, sql_type: str, max_digits: int) -> Column:
    """The value of ``column`` in scientific notation with the fewest significant digits that read back equal.

    The candidates with 1 to ``max_digits`` digits are built as one array, so
    the generated code stays small whatever the number of candidates.
    """
    formats = ", ".join(f"'%.{p - 1}e'" for p in range(1, max_digits + 1))
    return F.expr(
        f"coalesce(get(filter(transform(array({formats}), f -> format_string(f, {column})), "
        f"c -> try_cast(c AS {sql_type.upper()}) = {column}), 0), format_string('%.{max_digits - 1}e', {column}))"
    )


def _floating_layout(v: Column, sci: Column) -> Column:
    """Lay out shortest digits: plain for 0.001 <= |v| < 10^7, else d.dddE±n."""
    sign = F.regexp_extract(sci, _SCI, 1)
    lead = F.regexp_extract(sci, _SCI, 2)
    rest = F.regexp_extract(sci, _SCI, 3)
    exp = F.regexp_extract(sci, _SCI, 4).cast("int")
    digits = F.concat(lead, rest)
    e_form = F.concat(sign, lead, F.lit("."), F.when(rest == F.lit(""), F.lit("0")).otherwise(rest),
                      F.lit("E"), exp.cast("string"))
    padded = F.rpad(digits, F.greatest(exp + 1, F.length(digits)), "0")
    int_part = F.when(exp >= 0, F.substring(padded, F.lit(1), exp + 1)).otherwise(F.lit("0"))
    frac = F.when(exp >= 0, padded.substr(exp + 2, F.length(padded))).otherwise(
        F.concat(F.repeat(F.lit("0"), -exp - 1), digits))
    frac = F.when(frac == F.lit(""), F.lit("0")).otherwise(frac)
    plain = F.concat(sign, int_part, F.lit("."), frac)
    magnitude = F.abs(v)
    return (
        F.when(v == F.lit(0), v.cast("string"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("INF"))
        .when(v == F.lit(float("-inf")), F.lit("-INF"))
        .when((magnitude >= F.lit(1e-3)) & (magnitude < F.lit(1e7)), plain)
        .otherwise(e_form)
    )


def _special_floating(o: Column) -> Column:
    return (
        F.when(o.isin("INF", "+INF"), F.lit("INF"))
        .when(o == F.lit("-INF"), F.lit("-INF"))
        .when(o == F.lit("NaN"), F.lit("NaN"))
    )


def canonical_literals(df: DataFrame, o: str = "o", o_kind: str = "o_kind", datatype: str = "datatype") -> DataFrame:
    """``df`` with column ``o`` in canonical value form; all other columns unchanged.

    Floating-point values go through small staged columns (the parsed value,
    then its shortest digits) so that every expression stays small enough
    for whole-stage code generation.
    """
    cols = df.columns
    obj, kind, dt = F.col(o), F.col(o_kind), F.col(datatype)
    is_lit = kind == F.lit(LITERAL)
    is_double = is_lit & (dt == F.lit(XSD_DOUBLE)) & obj.rlike(_DOUBLE_VALID)
    is_float = is_lit & (dt == F.lit(XSD_FLOAT)) & obj.rlike(_DOUBLE_VALID)
    staged = df.withColumn("_kg_d", F.when(is_double, obj.try_cast("double"))).withColumn(
        "_kg_f", F.when(is_float, obj.try_cast("float")))
    staged = staged.withColumn(
        "_kg_sci",
        F.when(F.col("_kg_d").isNotNull(), _shortest_text("_kg_d", "double", 17))
        .when(F.col("_kg_f").isNotNull(), _shortest_text("_kg_f", "float", 9)),
    )
    value = F.coalesce(F.col("_kg_d"), F.col("_kg_f").cast("double"))
    floating = F.coalesce(_special_floating(obj), _floating_layout(value, F.col("_kg_sci")))
    local = F.when(dt.startswith(XSD), dt.substr(F.lit(len(XSD) + 1), F.length(dt)))
    canon = (
        F.when(local.isin(*INTEGER_TYPE_BOUNDS), _canonical_integer(obj, local))
        .when(dt == F.lit(XSD_DECIMAL), _canonical_decimal(obj))
        .when(dt.isin(XSD_DOUBLE, XSD_FLOAT), F.when(F.col("_kg_sci").isNotNull() | _special_floating(obj).isNotNull(), floating))
        .when(dt == F.lit(XSD_BOOLEAN),
              F.when(obj == F.lit("1"), F.lit("true")).when(obj == F.lit("0"), F.lit("false")))
    )
    out = F.when(is_lit, F.coalesce(canon, obj)).otherwise(obj)
    return staged.select(*[out.alias(c) if c == o else F.col(c) for c in cols])
