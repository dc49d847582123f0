"""Strict casts from JSON values to column types, built as SQL strings that also work inside array lambdas.

Spark's built-in casts are too permissive here: they coerce `true` to 1, 2.5 to 2 and "true" to a boolean.
Each value is therefore parsed into a raw type that accepts anything, then validated by its string representation.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
)

NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"


def raw_type(target_type: DataType) -> str:
    """Return the type to parse a value as before casting. String is cheaper, but loses whether the value was quoted."""
    return "variant" if isinstance(target_type, BooleanType | ArrayType) else "string"


def _is_integral(number: str) -> str:
    """Build a SQL predicate that checks a numeric string has no fractional part once its exponent is applied."""
    mantissa = f"substring_index(lower({number}), 'e', 1)"
    digits = f"trim(TRAILING '0' FROM replace({mantissa}, '.'))"
    exponent = f"coalesce(try_cast(split_part(lower({number}), 'e', 2) AS DOUBLE), 0)"
    return f"({digits} IN ('', '-') OR length({digits}) - length(substring_index({mantissa}, '.', 1)) <= {exponent})"


def cast_raw_value(raw: str, target_type: DataType) -> str:
    """Build SQL that casts a `raw_type` value to the target type, or null if invalid. The fast path is tried first."""
    type_name = target_type.simpleString()
    json_text = f"to_json({raw})"
    number = rf"IF({raw} RLIKE r'^{NUMBER_PATTERN}\z', {raw}, NULL)"
    match target_type:
        case StringType():
            return raw
        case BooleanType():
            return f"CASE {json_text} WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"
        case DoubleType():
            return f"try_cast({number} AS DOUBLE)"
        case IntegralType():
            via_decimal = f"IF({_is_integral(raw)}, try_cast(try_cast({number} AS DECIMAL(38, 0)) AS {type_name}), NULL)"
            return rf"IF({raw} RLIKE r'^[0-9]++\z', try_cast({raw} AS {type_name}), {via_decimal})"
        case ArrayType(elementType=IntegralType()):
            fast_path = f"try_cast(split(btrim({json_text}, '[]'), ',') AS {type_name})"
            fallback = f"IF(startswith({json_text}, '['), from_json({json_text}, '{type_name}'), NULL)"
            return rf"IF({json_text} RLIKE r'^\[(?:[0-9]{{1,9}}+[,\]])++\z', {fast_path}, {fallback})"
    raise TypeError(f"No JSON form is declared for {type_name}")


def is_type_mismatch(raw: str, typed: str, target_type: DataType) -> str:
    """Build a SQL predicate for a non-null value that failed to cast. Null and missing values are always valid."""
    cast_failed = f"{typed} IS NULL AND {raw} IS NOT NULL"
    return (
        f"{cast_failed} AND NOT is_variant_null({raw})"
        if raw_type(target_type) == "variant"
        else cast_failed
    )


def json_type(variant: str) -> str:
    """Build SQL for a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_map = "map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string', 'ARRAY', 'array', 'OBJECT', 'object')"
    return f"coalesce({type_map}[substring_index(schema_of_variant({variant}), '<', 1)], 'number')"
