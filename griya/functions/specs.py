"""Parse and format an ad's specification list, stored by the crawler as `[('Luas Tanah', '108 m²'), ...]`.

All repeated groups in the patterns are possessive, so matching uses constant stack space regardless of input length.
"""

from griya.functions.sql import literal

_WHITESPACE = r"[ \t\r\n\f]*+"
_OPEN, _CLOSE = r"\x28", r"\x29"
_HEX = r"\p{XDigit}"
_ESCAPE = rf"\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}}|[^xuU])"
_ITEM = rf"""(?:'(?:[^'\\\r\n]++|{_ESCAPE})*+'|"(?:[^"\\\r\n]++|{_ESCAPE})*+"|None)"""


def _comma_separated_pattern(item_pattern: str, closing_delimiter: str) -> str:
    return (
        rf"(?:{item_pattern}{_WHITESPACE}(?:,{_WHITESPACE}|(?={closing_delimiter})))*+"
    )


_INNER_LIST = rf"\[{_WHITESPACE}" + _comma_separated_pattern(_ITEM, r"\]") + r"\]"
# A single parenthesized item is a tuple only if it has a trailing comma.
_INNER_TUPLE = f"{_OPEN}{_WHITESPACE}(?:{_ITEM}{_WHITESPACE},{_WHITESPACE}{_comma_separated_pattern(_ITEM, _CLOSE)})?+{_CLOSE}"
_ANY_PAIR = rf"[\[(]\s*+({_ITEM})?+[\s,]*+({_ITEM})?+(?:[\s,]++|{_ITEM})*+[\])]"

# Fast path: nearly all pairs are two single-quoted strings without escapes, which parse several times faster.
_CANONICAL_ITEMS = r"'[^'\\\r\n]*', '[^'\\\r\n]*'"
_CANONICAL_PAIRS = (
    rf"(?:(?:{_OPEN}{_CANONICAL_ITEMS}{_CLOSE}|\[{_CANONICAL_ITEMS}\])(?:, |(?=\])))*+"
)
_CANONICAL_LIST = rf"\A\[{_CANONICAL_PAIRS}\]\z"
_CANONICAL_PAIR = "'([^']*)', '([^']*)'"

_GENERAL_PAIRS = _comma_separated_pattern(f"(?:{_INNER_TUPLE}|{_INNER_LIST})", r"\]")
_WELL_FORMED = rf"\A{_WHITESPACE}\[{_CANONICAL_PAIRS}{_WHITESPACE}{_GENERAL_PAIRS}\]{_WHITESPACE}\z"

# Group 1 captures text to leave unchanged: non-list input or any item. Group 2 captures an item or pair
# wrapped in redundant parentheses.
_REDUNDANT_PARENS = rf"(?s)(\A{_WHITESPACE}[^\[].*|{_ITEM})|{_OPEN}{_WHITESPACE}({_ITEM}|{_INNER_TUPLE}|{_INNER_LIST}){_WHITESPACE}{_CLOSE}"
# Python's parser rejects brackets nested deeper than this.
_MAX_NESTING = 200

_BACKSLASH = literal("\\")
_STRING_TOKEN = literal(rf"{_ESCAPE}|[^\\]++")
# Single-character escape sequences mapped to their decoded characters.
_SHORT_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
}


def is_well_formed(text: str) -> str:
    """Check whether the text is a single list of lists or tuples containing only quoted strings and `None`."""
    pattern = literal(_WELL_FORMED)
    return f"coalesce({text} RLIKE {pattern} OR {_strip_redundant_parens(text)} RLIKE {pattern}, false)"


def _strip_redundant_parens(text: str) -> str:
    """Remove redundant parentheses, such as those in `[(('a', ('b')))]`. Each pass strips the innermost level."""
    num_passes = f"least(regexp_count({text}, {literal(f'{_CLOSE}(?={_WHITESPACE}{_CLOSE})')}) + 2, {_MAX_NESTING})"
    strip_expr = f"regexp_replace(so_far, {literal(_REDUNDANT_PARENS)}, '$1$2')"
    return (
        f"aggregate(sequence(1, {num_passes}), {text}, (so_far, pass) -> {strip_expr})"
    )


def is_canonical(text: str) -> str:
    """Check whether the text is a well-formed list in canonical format."""
    return f"({text} RLIKE {literal(_CANONICAL_LIST)})"


def extract_spec_items(text: str, canonical_flag: str, position: int) -> str:
    """Extract the item at `position` (1 or 2) from each pair in a well-formed list, with null for missing items.

    `canonical_flag` is the result of `is_canonical`, passed in so that extracting both items evaluates it only once.
    """
    pairs = f"substring({_strip_redundant_parens(text)}, instr({text}, '[') + 1)"
    tokens = f"regexp_extract_all({pairs}, {literal(_ANY_PAIR)}, {position})"
    unquoted = "substring(token, 2, length(token) - 2)"
    item = f"""CASE WHEN token IN ('', 'None') THEN NULL
                    WHEN contains(token, {_BACKSLASH}) THEN {_unescape_string(unquoted)}
                    ELSE {unquoted} END"""
    fast_path = f"regexp_extract_all({text}, {literal(_CANONICAL_PAIR)}, {position})"
    return f"IF({canonical_flag}, {fast_path}, transform({tokens}, token -> {item}))"


def _unescape_string(text: str) -> str:
    when_clauses = " ".join(
        f"WHEN {literal(escape)} THEN {literal(char)}"
        for escape, char in _SHORT_ESCAPES.items()
    )
    # Prepend a byte order mark so that the decoder does not strip an escaped BOM in the data.
    code_point = (
        "decode(unhex('0000FEFF' || lpad(substring(piece, 3), 8, '0')), 'UTF-32')"
    )
    is_code_point = "piece RLIKE " + literal(r"\A\\[xuU]")
    decoded = (
        f"CASE piece {when_clauses} ELSE IF({is_code_point}, {code_point}, piece) END"
    )
    return f"array_join(transform(regexp_extract_all({text}, {_STRING_TOKEN}, 0), piece -> {decoded}), '')"


def format_specs(pairs: str) -> str:
    """Serialize an array of `[key, value]` arrays to the stored text format."""
    escaped = "item"
    for escape, char in _SHORT_ESCAPES.items():
        escaped = f"replace({escaped}, {literal(char)}, {literal(escape)})"
    quote = literal("'")
    items = (
        f"transform(pair, item -> coalesce({quote} || {escaped} || {quote}, 'None'))"
    )
    return f"'[' || array_join(transform({pairs}, pair -> '[' || array_join({items}, ', ') || ']'), ', ') || ']'"
