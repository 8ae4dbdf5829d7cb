"""SQL expressions that derive locations, flags and normalized labels from free text."""

import re

from griya.functions.sql import literal, nested_literal
from griya.rules import DEFAULT_RULES, Rules


def split_address(address: str) -> tuple[str, str]:
    """Split an address into district and city: its first two comma-separated parts, untrimmed."""
    return f"substring_index({address}, ',', 1)", f"get(split({address}, ',', 3), 1)"


def column_name(label: str) -> str:
    """Convert an attribute or header label to its staging column name, e.g. `Luas Tanah` to `luas_tanah`."""
    return f"replace(lower({label}), ' ', '_')"


def parse_amenities(amenities: str) -> str:
    """Parse a comma-separated list into an array of distinct, trimmed, lowercase amenities."""
    return f"array_remove(array_distinct(transform(split({amenities}, ','), piece -> lower(trim(piece)))), '')"


def housing_estate_flag(amenities: str, rules: Rules = DEFAULT_RULES) -> str:
    """Return 1 if the amenities contain a housing estate keyword, otherwise 0."""
    pattern = "|".join(map(re.escape, rules.estate_keywords))
    return (
        f"IF(lower({amenities}) RLIKE {literal(pattern)}, 1L, 0L)" if pattern else "0L"
    )


def parking_flag(carport: str, garage: str) -> str:
    """Return 1 if carport or garage is non-null, regardless of its value, otherwise 0."""
    return f"IF(coalesce({carport}, {garage}) IS NULL, 0L, 1L)"


def _normalize_label(label: str, poor_value: str, good_value: str, rules: Rules) -> str:
    label_map = dict.fromkeys(rules.good_labels, good_value) | dict.fromkeys(
        rules.poor_labels, poor_value
    )
    return f"{nested_literal(label_map, 'map<string, string>')}[lower({label})]"


def normalize_furnishing(label: str, rules: Rules = DEFAULT_RULES) -> str:
    """Normalize a label to `Unfurnished` or `Furnished`, or null if it is unrecognized."""
    return _normalize_label(label, "Unfurnished", "Furnished", rules)


def normalize_condition(label: str, rules: Rules = DEFAULT_RULES) -> str:
    """`Butuh renovasi` (needs work), `Bagus` (good), or the default for a label outside the vocabulary."""
    return f"coalesce({_normalize_label(label, 'Butuh renovasi', 'Bagus', rules)}, {literal(rules.default_condition)})"


def encode_furnishing(label: str) -> str:
    """Encode a normalized furnishing label as 1 (unfurnished) or 2 (furnished)."""
    return f"CASE {label} WHEN 'Unfurnished' THEN 1D WHEN 'Furnished' THEN 2D END"


def decode_furnishing(code: str) -> str:
    """Decode a furnishing code of exactly 1 or 2 to its label."""
    return f"try_element_at(map(1D, 'Unfurnished', 2D, 'Furnished'), {code})"


def binarize_furnishing(code: str) -> str:
    """Return the model's furnishing feature: 2 if the code is exactly 2, otherwise 1 (including for null)."""
    return f"IF({code} = 2, 2L, 1L)"
