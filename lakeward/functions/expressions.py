"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation; nothing calls back
into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that may appear in catalog statements: ASCII letters, digits, '_' and
# '-', nothing else.  ``\z`` anchors at the true end of input, so a trailing
# newline does not slip through as it would with ``$``.
SAFE_NAME_PATTERN = r"^[A-Za-z0-9_\-]+\z"

# Storage schemes a registered table may point at (case-sensitive prefixes).
LOCATION_SCHEMES = ("s3://", "s3a://", "abfss://", "gs://")

# Column types a table declaration may use, compared ignoring case.
COLUMN_TYPES = (
    "STRING", "BINARY", "BOOLEAN", "INT", "BIGINT", "LONG", "FLOAT", "DOUBLE",
    "DATE", "TIMESTAMP", "DECIMAL",
)

# Runs of these characters become one '_' in a tag key: . , - = / : ' ; ( ) `
# plus Unicode white space and the separators U+001C..U+001F.
TAG_KEY_SEPARATORS = r"(?U)[.,\-=/:';()`\s\x1c-\x1f]+"

# A tag key the catalog accepts once separators are folded.
TAG_KEY_PATTERN = r"^[A-Za-z0-9_]+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_safe_name(c: str | Column) -> Column:
    """True when the value is non-empty and only ASCII letters, digits, '_' or '-'."""
    c = col_(c)
    return F.coalesce(c.rlike(SAFE_NAME_PATTERN), F.lit(False))


def has_allowed_scheme(c: str | Column, schemes=LOCATION_SCHEMES) -> Column:
    """True when the location starts with one of the allowed schemes (exact case)."""
    c = col_(c)
    cond = F.lit(False)
    for s in schemes:
        cond = cond | F.startswith(c, F.lit(s))
    return F.coalesce(cond, F.lit(False))


def normalize_tag_key(c: str | Column) -> Column:
    """Fold a raw label or attribute name into the catalog's tag-key alphabet.

    Each run of separators becomes one '_', '_' is trimmed from both ends, and
    the key is null unless only ASCII letters, digits and '_' remain.
    """
    folded = fold_tag_key(c)
    return F.when(is_tag_key(folded), folded)


def fold_tag_key(c: str | Column) -> Column:
    """A raw name with each run of separators as one '_' and no '_' at its ends; it may hold other characters yet."""
    return F.btrim(F.regexp_replace(col_(c), TAG_KEY_SEPARATORS, "_"), F.lit("_"))


def is_tag_key(c: str | Column) -> Column:
    """True when a folded name is in the catalog's tag-key alphabet."""
    return col_(c).rlike(TAG_KEY_PATTERN)


def sql_string(c: str | Column) -> Column:
    """Render a value as a Spark SQL string literal: ' doubled, \\ doubled."""
    c = col_(c)
    esc = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.concat(F.lit("'"), esc, F.lit("'"))


def sql_ident(c: str | Column) -> Column:
    """Quote one identifier part with backticks, doubling embedded backticks."""
    c = col_(c)
    return F.concat(F.lit("`"), F.replace(c, F.lit("`"), F.lit("``")), F.lit("`"))


def table_ident(catalog: str | Column, namespace: str | Column, name: str | Column) -> Column:
    return F.concat_ws(".", sql_ident(catalog), sql_ident(namespace), sql_ident(name))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(col_(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain_decimal(text: Column) -> Column:
    """Turn Java's exponent form of a double (``1.0E-5``) into plain digits."""
    pattern = r"^(-?)(\d+)(?:\.(\d*))?[eE]([+-]?\d+)$"
    sign = F.regexp_extract(text, pattern, 1)
    mant = F.regexp_extract(text, pattern, 2)
    frac = F.regexp_extract(text, pattern, 3)
    exp = F.regexp_extract(text, pattern, 4).cast("int")
    digits = F.concat(mant, frac)
    point = F.length(mant) + exp  # position of the decimal point within digits
    int_part = F.when(point <= 0, F.lit("0")).otherwise(F.rpad(digits, point, F.lit("0")))
    frac_part = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(
        F.substring(digits, point + 1, F.length(digits))
    )
    frac_part = F.regexp_replace(frac_part, "0+$", "")
    int_part = F.regexp_replace(int_part, "^0+(?=\\d)", "")
    return F.concat(sign, int_part, F.lit("."), F.when(frac_part == "", "0").otherwise(frac_part))


def json_field_text(text: Column, field: str) -> Column:
    """Compact JSON text of one field of an object that is given as JSON text.

    Strings keep their quotes, objects the order of their keys, integers all of
    their digits, and fractions take their shortest decimal form without an
    exponent (``98.5``, ``10000000.5``, ``51.0``).  JSON null and a missing field give null.
    """
    # Arrays of one item, since what a lambda takes is worked out once, however often it is looked at.
    read = F.array(F.struct(
        F.from_json(text, f"`{field}` string")[field].alias("value"), F.from_json(text, f"`{field}` variant")[field].alias("typed"),
    ))
    known = F.transform(read, lambda r: F.struct(r["value"].alias("value"), r["typed"].alias("typed"), F.schema_of_variant(r["typed"]).alias("kind")))

    def as_text(r: Column) -> Column:
        number = r["kind"].startswith("DECIMAL") | r["kind"].isin("DOUBLE", "FLOAT")
        return F.when(r["kind"] == "STRING", F.to_json(r["typed"])).when(number & r["value"].rlike("[eE]"), _plain_decimal(r["value"])).otherwise(r["value"])

    return F.transform(known, as_text)[0]


def tag_value_text(value_json: str | Column) -> Column:
    """The text a governance attribute value becomes as a tag value.

    A JSON string is used as it is (unquoted), ``true``/``false`` become
    ``True``/``False`` and numbers keep their JSON text.
    """
    j = col_(value_json)
    return (
        F.when(j.startswith('"') & ~j.contains("\\"), j.substr(F.lit(2), F.length(j) - 2))  # nothing in it is escaped
        .when(j.startswith('"'), F.variant_get(F.parse_json(j), "$", "string"))
        .when(j == "true", F.lit("True"))
        .when(j == "false", F.lit("False"))
        .otherwise(j)
    )
