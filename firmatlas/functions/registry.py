"""Expressions for CNPJ numbers, status codes, dates and amounts."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName, built_once
from firmatlas.functions.text import (
    digits,
    matches_fully,
    lookup_label,
    or_empty,
    trimmed,
    zero_padded,
)

# Registry codes for status, company size and partner type. Dumps sometimes omit the leading zero.
ACTIVE_STATUS_CODES = ("02", "2")
CLOSED_STATUS_CODES = ("08", "8")
COMPANY_SIZE_LABELS = {
    "00": "Não informado",
    "0": "Não informado",
    "01": "Microempresa",
    "1": "Microempresa",
    "03": "Empresa de Pequeno Porte",
    "3": "Empresa de Pequeno Porte",
    "05": "Demais",
    "5": "Demais",
}
PARTNER_TYPE_LABELS = {"1": "Pessoa Jurídica", "2": "Pessoa Física", "3": "Estrangeiro"}
PARTNER_TYPE_CODES = {"PJ": "1", "PF": "2", "EXT": "3"}
UNKNOWN_LABEL = "Desconhecido"


def pad_cnpj_base(base: ColumnOrName = "cnpj_basico") -> Column:
    return zero_padded(base, 8)


@built_once
def full_cnpj(
    base: ColumnOrName = "cnpj_basico",
    branch: ColumnOrName = "cnpj_ordem",
    check: ColumnOrName = "cnpj_dv",
) -> Column:
    """Build an establishment's CNPJ from its base, branch and check digits, zero-padded to 8, 4 and 2 digits."""
    return F.concat(pad_cnpj_base(base), zero_padded(branch, 4), zero_padded(check, 2))


@built_once
def formatted_cnpj(cnpj: ColumnOrName) -> Column:
    """Format the first 14 digits, left-padded with zeros, as NN.NNN.NNN/NNNN-NN."""
    return F.regexp_replace(
        F.lpad(digits(cnpj), 14, "0"), "(..)(...)(...)(....)(..)", "$1.$2.$3/$4-$5"
    )


def check_digits_hold(cnpj: ColumnOrName) -> Column:
    """Validate both modulo-11 check digits of a CNPJ that is known to have 14 digits."""
    cnpj_number = or_empty(cnpj).try_cast("bigint")
    reversed_digits = [
        F.pmod(F.call_function("div", cnpj_number, F.lit(10**position)), 10)
        for position in range(14)
    ]

    def is_valid_check_digit(position: int) -> Column:
        weighted_digits = (
            digit * (2 + offset % 8)
            for offset, digit in enumerate(reversed_digits[position + 1 :])
        )
        remainder = functools.reduce(operator.add, weighted_digits) % 11
        return (11 - remainder) % 11 % 10 == reversed_digits[position]

    return is_valid_check_digit(1) & is_valid_check_digit(0)


def is_active(status_col: str = "situacao_cadastral") -> Column:
    """Return whether the status is active; null for a null status. Supports Parquet predicate pushdown."""
    return F.col(status_col).isin(*ACTIVE_STATUS_CODES)


def is_closed(status_col: str = "situacao_cadastral") -> Column:
    return F.col(status_col).isin(*CLOSED_STATUS_CODES)


def is_head_office(flag_col: str = "identificador_matriz_filial") -> Column:
    return F.col(flag_col) == "1"


@built_once
def size_class(code: ColumnOrName = "porte_empresa") -> Column:
    return lookup_label(or_empty(code), COMPANY_SIZE_LABELS, UNKNOWN_LABEL)


@built_once
def partner_kind(code: ColumnOrName = "identificador_socio") -> Column:
    return lookup_label(trimmed(code), PARTNER_TYPE_LABELS, UNKNOWN_LABEL)


def as_date(value: ColumnOrName) -> Column:
    """Parse a yyyymmdd string as a date; null unless it is a valid date in 1900 or later."""
    iso_date = F.regexp_replace(value, "(....)(..)(..)", "$1-$2-$3")
    return F.when(
        matches_fully(value, "(?:19|[2-9][0-9])[0-9]{6}"), iso_date.try_cast("date")
    )


def as_amount(value: ColumnOrName) -> Column:
    """Parse a string such as '1500,00' as a decimal; null unless it is 1 to 15 digits, a comma and two digits."""
    decimal_text = F.replace(value, F.lit(","), F.lit("."))
    return F.when(
        matches_fully(value, "[0-9]{1,15},[0-9]{2}"),
        decimal_text.try_cast("decimal(17,2)"),
    )
