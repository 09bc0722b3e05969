"""Identify the individual or corporate shareholder in each partner row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.registry import PARTNER_TYPE_CODES
from firmatlas.functions.text import digits, folded, trimmed
from firmatlas.operators.partners import PARTNER_NAME_COLUMN


def with_shareholder(partners: DataFrame) -> DataFrame:
    """Add ``doc``, a normalized ``name`` for individuals and ``owner`` for companies; null where not applicable."""
    partner_type = trimmed("identificador_socio")
    doc = F.col("doc")
    is_person = (partner_type == PARTNER_TYPE_CODES["PF"]) & (doc != "")
    is_company = (partner_type == PARTNER_TYPE_CODES["PJ"]) & (F.length(doc) == 14)
    return partners.withColumn("doc", digits("cnpj_cpf_socio")).withColumns(
        {
            "name": F.when(is_person, folded(PARTNER_NAME_COLUMN)),
            "owner": F.when(is_company, F.substring(doc, 1, 8)),
        }
    )
