"""SQL expressions that parse numbers from ad text. Unparseable text yields null and never raises an error."""

from collections.abc import Iterable

from griya.functions.sql import literal, is_in
from griya.rules import DEFAULT_RULES, Rules

# Allow at most 18 digits so that adding or subtracting two values cannot overflow a bigint.
_INTEGER_PATTERN = literal(r"\A\s*[+-]?\d{1,18}\s*\z")
_DECIMAL_PATTERN = literal(r"\A\s*[+-]?\d{1,18}(?:\.\d+)?\s*\z")
# Matches one or two digit groups. Any text between two groups is treated as the decimal separator.
_PRICE_DIGITS_PATTERN = literal(r"\A\D*+(\d++)\D*+(\d*+)\D*+\z")


def parse_integer(text: str) -> str:
    """Parse a signed integer, allowing surrounding whitespace."""
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS bigint), NULL)"


def parse_area(text: str, rules: Rules = DEFAULT_RULES) -> str:
    """Parse an integer area in square metres from text such as `108 m²`."""
    return parse_integer(f"replace({text}, {literal(rules.area_unit)})")


def nullify_sentinels(text: str, sentinels: Iterable[str]) -> str:
    """Replace sentinel strings that represent an unknown value with null."""
    return f"IF({is_in(text, sentinels)}, NULL, {text})"


def parse_power(text: str, rules: Rules = DEFAULT_RULES) -> str:
    """Parse watts from text such as `2200 Watt`. A dot is treated as the decimal separator."""
    number = f"replace({nullify_sentinels(text, rules.unknown_power)}, {literal(rules.power_unit)})"
    return f"IF({number} RLIKE {_DECIMAL_PATTERN}, try_cast({number} AS double), NULL)"


def _case_by_price_unit(text: str, result_by_unit: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN contains({text}, {literal(unit)}) THEN {result}"
        for unit, result in result_by_unit.items()
    )
    return f"CASE {when_clauses} END"


def extract_price_unit(text: str, rules: Rules = DEFAULT_RULES) -> str:
    """Return the first unit in `rules.price_units` that appears in the text."""
    return _case_by_price_unit(
        text, {unit: literal(unit) for unit in rules.price_units}
    )


def parse_price(text: str, rules: Rules = DEFAULT_RULES) -> str:
    """Whole millions of rupiah from text such as `Rp 1,75 Miliar`, truncated.

    By default the scaling is done in binary floating point, so `Rp 2,01 Miliar` is 2009. With
    `rules.exact_prices` the decimal point is moved within the digits instead, which gives 2010.
    """
    # Text that does not match the pattern still contains its price unit, so the cast returns null.
    if rules.exact_prices:
        decimal_places = _case_by_price_unit(
            text, {unit: str(exponent) for unit, exponent in rules.price_units.items()}
        )
        fraction_digits = f"rpad(regexp_extract({text}, {_PRICE_DIGITS_PATTERN}, 2), {decimal_places}, '0')"
        return f"try_cast(regexp_replace({text}, {_PRICE_DIGITS_PATTERN}, '$1') || {fraction_digits} AS bigint)"
    multiplier = _case_by_price_unit(
        text,
        {unit: literal(10.0**exponent) for unit, exponent in rules.price_units.items()},
    )
    number = (
        f"try_cast(regexp_replace({text}, {_PRICE_DIGITS_PATTERN}, '$1.$2') AS double)"
    )
    # The cast clamps exactly 2**63 to the maximum bigint. Adding 1 makes that case overflow to null.
    return f"(try_add(try_cast({multiplier} * {number} AS bigint), 1L) - 1L)"


def price_per_m2(price: str, land_area: str, building_area: str) -> str:
    """Divide the price by the sum of land and building area. Return null if the sum is 0."""
    return f"try_divide({price}, {land_area} + {building_area})"


def fill_default(text: str, default: int | None) -> str:
    """Parse a count, using `default` if it is missing. Unparseable text still yields null."""
    return f"IF({text} IS NULL, {literal(default)}, {parse_integer(text)})"


def fill_building_area(
    building_area: str, land_area: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Parse the building area, falling back to the land area if it is missing."""
    return parse_area(f"coalesce({building_area}, {land_area})", rules)


def infer_floors(
    floors: str, building_area: str, land_area: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Parse the floor count. If it is missing, infer 2 when building area exceeds land area, otherwise 1.

    By default, the areas are compared as strings, so `84 m²` exceeds `100 m²`. With
    `rules.numeric_floors`, they are compared numerically.
    """
    if rules.numeric_floors:
        building_area = parse_area(building_area, rules)
        land_area = parse_area(land_area, rules)
    return f"IF({floors} IS NULL, IF({building_area} > {land_area}, 2L, 1L), {parse_integer(floors)})"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs(double({number})) < double('inf'), {number}, NULL)"
