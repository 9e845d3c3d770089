"""SQL expressions for regex matching on a listing's full title and description."""

from casalens.functions.sql import literal

_TEXT = "concat(coalesce(title, ''), ' ', coalesce(description, ''))"

# Spellings of "square metres" used in listings.
_UNIT = "(?:m2|m²|mts2|metros cuadrados)"

# Java lookbehinds operate on full code points only if they contain a character outside the
# Basic Multilingual Plane, so include one such digit explicitly.
_ANY_DIGIT = "[\\d\N{MATHEMATICAL BOLD DIGIT ZERO}]"

# Mobile number: ten digits starting with 3, grouped 3-3-4. Match the 3 first so most positions fail fast.
_PHONE_PATTERN = rf"(?U)3(?<!{_ANY_DIGIT}3)\d{{2}}[\s.-]?\d{{3}}[\s.-]?\d{{4}}(?!\d)"

_AREA_MENTION_PATTERN = rf"(?iU)\d\d\s*+{_UNIT}"

# Stricter than the mention pattern because the value is extracted: "1.200 m2" must not match as 200.
_AREA_VALUE_PATTERN = rf"[0-9](?<![0-9.,][0-9])[0-9]{{1,3}}(?=(?iU)\s*+{_UNIT})"

# Most texts contain no 3, so prefilter with a substring check, which is much faster than the regex.
HAS_PHONE = f"((contains(title, '3') OR contains(description, '3')) IS TRUE AND {_TEXT} RLIKE {literal(_PHONE_PATTERN)})"
MENTIONS_AREA = f"{_TEXT} RLIKE {literal(_AREA_MENTION_PATTERN)}"

# The first area found in the text, in square metres, or null if there is no match.
TEXT_AREA = (
    f"double(get(regexp_extract_all({_TEXT}, {literal(_AREA_VALUE_PATTERN)}, 0), 0))"
)
