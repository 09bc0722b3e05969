"""Contact details shared between companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.addresses import postal_address
from firmatlas.functions.contacts import cell_values
from firmatlas.functions.registry import is_active
from firmatlas.functions.text import folded, lower
from firmatlas.layouts import ESTABLISHMENT_FIELDS, CNPJ_FIELDS
from firmatlas.operators.establishments import with_normalized_contacts
from firmatlas.sources.company_store import get_active_sites
from firmatlas.sources.tables import Tables


def shared_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Find emails, phones and addresses used by multiple companies, such as those of accountants or virtual offices.

    Only counts are computed, pre-aggregated per company, so a contact shared by millions does not cause skew.
    """
    sites = with_normalized_contacts(
        get_active_sites(Tables(spark, tables), _with_active_address)
    )
    contacts_by_kind = {
        "email": cell_values(lower("email")),
        "phone": cell_values("telefones_norm"),
        "address": F.array(folded("endereco")),
    }
    return (
        sites.withColumns(contacts_by_kind)
        .unpivot("company", list(contacts_by_kind), "kind", "found")
        .select("company", "kind", F.explode_outer("found").alias("value"))
        .filter("value != ''")
        .groupBy("kind", "value")
        .agg(
            F.count_distinct("company").alias("n_companies"),
            F.count("*").alias("n_establishments"),
        )
        .filter("n_companies > 1")
    )


def _with_active_address(records: DataFrame) -> DataFrame:
    """Add ``endereco``, which is cheaper to shuffle than its eight source fields, and null out inactive records' details.

    Inactive records must be kept to supersede active records from earlier dumps, but only need their CNPJ and status.
    """
    detail_columns = [
        name
        for name in ESTABLISHMENT_FIELDS
        if name not in (*CNPJ_FIELDS, "situacao_cadastral")
    ]
    masked = records.withColumns(
        {name: F.when(is_active(), F.col(name)) for name in detail_columns}
    )
    return masked.withColumn("endereco", postal_address())
