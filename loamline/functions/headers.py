"""Normalization of laboratory column headers across wordings, abbreviations and typos."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbols and names of the elements that soil laboratories report.
_ELEMENTS = """
    ag silver, al aluminum, as arsenic, b boron, ba barium, be beryllium, c carbon, ca calcium,
    cd cadmium, cl chloride, co cobalt, cr chromium, cu copper, fe iron, h hydrogen, hg mercury,
    k potassium, li lithium, mg magnesium, mn manganese, mo molybdenum, n nitrogen, na sodium,
    ni nickel, p phosphorus, pb lead, s sulfur, sb antimony, se selenium, si silicon, sn tin,
    sr strontium, ti titanium, v vanadium, zn zinc
"""

# Other soil chemistry abbreviations and variant spellings, each followed by its expansion.
_ABBREVIATIONS = """
    aluminium aluminum, ammonium ammonium nitrogen, bd bulk density, cec cation exchange capacity,
    ec conductivity, nh4 ammonium nitrogen, nitrate nitrate nitrogen, no3 nitrate nitrogen,
    om organic matter, org organic, sar sodium adsorption, sat saturation, sulphur sulfur,
    tc total carbon, textural texture, tn total nitrogen
"""

# Redundant words that are ignored when matching headers.
_STOP_WORDS = set("class dry electrical extractable fraction in of ratio soil".split())

# Maps each extractant to the analytes it is the default for. With any other analyte, the extractant
# identifies a different measurement and must be kept.
_DEFAULT_METHOD_ANALYTES = {
    "water": {"ph", "conductivity"},
    "dtpa": {"copper", "iron", "manganese", "zinc"},
}

# Unit aliases. Units in the same tuple are numerically equivalent, so no conversion is needed.
_UNIT_SYNONYMS = (
    ("mg/kg", "ppm"),
    ("meq/l",),
    ("cmol/kg", "meq/100g"),
    ("ds/m", "mmhos/cm", "ms/cm"),
    ("g/cm3", "g/cm"),
    ("%",),
    ("cm",),
)

_ABBREVIATION_TO_WORDS = {
    abbreviation: words
    for abbreviation, *words in map(
        str.split, f"{_ELEMENTS},{_ABBREVIATIONS}".split(",")
    )
}
_VOCABULARY = sorted(
    {word for words in _ABBREVIATION_TO_WORDS.values() for word in words}
)
_CANONICAL_UNITS = {
    alias: aliases[0] for aliases in _UNIT_SYNONYMS for alias in aliases
}
_UNIT_PATTERN = re.compile(
    rf"%|(?<![a-z0-9/])(?:{'|'.join(_CANONICAL_UNITS)})(?![a-z0-9/])"
)

_MIN_FUZZY_MATCH_LENGTH = 6


def normalize_header(header: Column) -> Column:
    """Normalize a header to a struct of its ``subject`` and nullable ``unit``.

    Equivalent headers, such as ``Sulphur, mg/kg`` and ``S (ppm)``, produce the same struct.
    """

    def parse_batch(headers: pa.Array) -> pa.Array:
        parsed_headers = [parse_header(text or "") for text in headers.to_pylist()]
        return pa.array(
            parsed_headers, pa.struct({"subject": pa.string(), "unit": pa.string()})
        )

    return F.arrow_udf(parse_batch, "struct<subject: string, unit: string>")(header)


def parse_header(text: str) -> tuple[str, str | None]:
    """Parse a header into its subject (expanded, sorted words) and its canonical unit, if any."""
    text = unicodedata.normalize("NFKC", text).lower().replace(".", "")
    unit_match = _UNIT_PATTERN.search(text)
    name = re.sub(r"\b1:1\b|(?<=\w) as (?=\w)", " ", _UNIT_PATTERN.sub(" ", text))
    words = {
        word
        for token in re.findall(r"[^\W_]+", name)
        if token not in _STOP_WORDS
        for word in _expand_token(token)
    }
    words -= {
        extractant
        for extractant, analytes in _DEFAULT_METHOD_ANALYTES.items()
        if words & analytes
    }
    return " ".join(sorted(words)), unit_match and _CANONICAL_UNITS[unit_match[0]]


def _expand_token(token: str) -> list[str]:
    """Correct typos and expand abbreviations, falling back to the token itself."""
    if (
        token not in _ABBREVIATION_TO_WORDS
        and token not in _VOCABULARY
        and len(token) >= _MIN_FUZZY_MATCH_LENGTH
    ):
        token = next((word for word in _VOCABULARY if _is_typo_of(token, word)), token)
    return _ABBREVIATION_TO_WORDS.get(token, [token])


def _is_typo_of(token: str, word: str) -> bool:
    """Return whether ``token`` is a prefix of ``word`` or differs by one insertion or deletion.

    Substitutions are excluded because they can name a different substance (nitrite vs. nitrate).
    """
    shorter, longer = sorted((token, word), key=len)
    return word.startswith(token) or (
        len(longer) == len(shorter) + 1
        and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
    )
