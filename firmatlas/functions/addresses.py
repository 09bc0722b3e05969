"""Expressions that build postal addresses from registry fields and normalize them for geocoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName, built_once
from firmatlas.functions.text import digits, or_null, trimmed, upper

# Street types that may be entered with no space before the street name. Spaces are inserted in this order.
STREET_TYPES = (
    "RUA AVENIDA AV ALAMEDA TRAVESSA ESTRADA RODOVIA ROD PRAÇA PRACA LARGO VIA VIELA SERVIDAO SERVIDÃO PARQUE"
).split()

# A postal code prefixed with "CEP", and an area code and state entered in place of the city (" - 16/SP - ").
POSTAL_CODE_PATTERN = r"(?U)CEP\s*([0-9]{5}-?[0-9]{3})"
AREA_CODE_AND_STATE_PATTERN = r"(?U)\s*-\s*[0-9]{2}\s*/\s*[A-Z]{2}\s*-?"


def format_postal_code(value: ColumnOrName) -> Column:
    """Strip non-digits and format the result as NNNNN-NNN if it has exactly eight digits."""
    return F.regexp_replace(digits(value), "^(.{5})(.{3})$", "$1-$2")


@built_once
def postal_address(
    city: ColumnOrName = "municipio", state: ColumnOrName = "uf"
) -> Column:
    """Build a single-line address from an establishment's address fields, skipping blank ones."""

    def with_separator(separator: str, value: Column) -> Column:
        return F.concat(F.lit(separator), or_null(value))

    address_line = F.concat_ws(
        "",
        F.concat(or_null(trimmed("tipo_logradouro")), F.lit(" ")),
        trimmed("logradouro"),
        with_separator(", ", trimmed("numero")),
        with_separator(" - ", trimmed("complemento")),
        with_separator(" - ", trimmed("bairro")),
        with_separator(" - ", trimmed(city)),
        with_separator("/", trimmed(state)),
        with_separator(" - CEP ", format_postal_code("cep")),
    )
    return F.btrim(address_line, F.lit(" -,"))


@built_once
def typed_postal_code(address: ColumnOrName) -> Column:
    """Extract the first "CEP"-prefixed postal code in its original format; '' if there is none."""
    return F.regexp_extract(upper(address), POSTAL_CODE_PATTERN, 1)


@built_once
def geocoder_street(address: ColumnOrName, keep_whole_words: bool = False) -> Column:
    """Uppercase an address, remove its postal code, and normalize separators and whitespace.

    A street type is split off any longer word that starts with it, so AVENIDA becomes AV ENIDA. Recorded geocoder
    responses are keyed by that spelling. ``keep_whole_words`` preserves words that are street types themselves.
    """
    upper_address = upper(trimmed(address))
    spaced_address = _apply_replacements(
        upper_address,
        {
            _unspaced_street_type_pattern(word, keep_whole_words): f"{word} "
            for word in STREET_TYPES
        },
    )
    # A single regex check lets most addresses skip the replacement pass for each street type.
    text = F.when(
        upper_address.rlike(f"(?:{'|'.join(STREET_TYPES)})[A-Z0-9]"), spaced_address
    ).otherwise(upper_address)
    cleanup_rules = {
        rf"(?U){_word_start_pattern('KM')}\s*(?=[0-9])": "KM ",
        AREA_CODE_AND_STATE_PATTERN: " ",
        rf"{POSTAL_CODE_PATTERN}(?s)(.*)": "$2",
        " - ": ", ",
        r"(?U)\s*,\s*": ", ",
        r"(?U)\s{2,}": " ",
    }
    return F.btrim(_apply_replacements(text, cleanup_rules), F.lit(" ,;-"))


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for pattern, replacement in replacements.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _word_start_pattern(word: str) -> str:
    """Build a regex that matches ``word`` at the start of a word.

    The literal precedes the lookbehind so that the regex engine can skip ahead to it.
    """
    return rf"{word}(?<![\p{{L}}\p{{N}}_]{word})"


def _unspaced_street_type_pattern(street_type: str, keep_whole_words: bool) -> str:
    longer_types = [
        word
        for word in [*STREET_TYPES, "VIADUTO"]
        if word != street_type and word.startswith(street_type)
    ]
    negative_lookaheads = "".join(
        f"(?!{word.removeprefix(street_type)})"
        for word in longer_types
        if keep_whole_words
    )
    return f"{_word_start_pattern(street_type)}{negative_lookaheads}(?=[A-Z0-9])"
