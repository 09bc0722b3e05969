"""Score establishments based on their trade names and registry attributes.

Companies whose base CNPJ ends in 0 or 1 form the test set, so no company appears in both training and test data.
With ``out``, a job saves its model to ``<job>/model`` and its test metrics to ``<job>/quality.json``.
Pass a saved ``model`` to score with it instead of retraining.
"""

import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.functions.activities import (
    PRIMARY_CNAE_COLUMN,
    TECHNOLOGY_CNAE_CODES,
    Codes,
    parse_codes,
    extract_secondary_codes,
)
from firmatlas.functions.registry import (
    as_amount,
    as_date,
    is_active,
    is_closed,
    size_class,
)
from firmatlas.functions.text import digits, folded, trimmed
from firmatlas.operators.evidence import fit_weights, score_rows
from firmatlas.scratch import materialize
from firmatlas.sinks.tables import replacing, write_table
from firmatlas.sources.company_store import current_sites, get_sites_with_companies
from firmatlas.sources.tables import Tables

log = logging.getLogger(__name__)


def learn_segment_from_name(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    codes: Codes = TECHNOLOGY_CNAE_CODES,
    model: str | None = None,
) -> DataFrame:
    """Predict from trade name tokens whether an establishment's primary activity is in a segment.

    A high score with label 0 indicates a business that the code list may miss.
    """
    named_sites = current_sites(Tables(spark, tables)).filter(
        trimmed("nome_fantasia") != ""
    )
    tokens = F.array_distinct(
        F.regexp_extract_all(folded("nome_fantasia"), F.lit("[A-Z0-9]+"), 0)
    )
    examples = named_sites.withColumns(
        {"label": F.col(PRIMARY_CNAE_COLUMN).isin(parse_codes(codes)), "tokens": tokens}
    )
    return _train_and_score(
        examples, out and f"{out}/learn_segment_from_name", model, smoothing=5
    )


def learn_closure_risk(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Predict whether an establishment is closed, excluding status, status date and status reason from the features.

    A high score with label 0 indicates an active establishment whose record is likely stale.
    """
    source = Tables(spark, tables)
    company_columns = {
        name: F.col(name)
        for name in ("porte_empresa", "natureza_juridica", "capital_social")
    }
    sites = get_sites_with_companies(source, company_columns, is_active() | is_closed())
    features = {
        "opened": F.year(as_date("data_inicio_atividade")),
        "division": F.substring(PRIMARY_CNAE_COLUMN, 1, 2),
        "further_activities": F.least(F.size(extract_secondary_codes()), F.lit(4)),
        "state": F.col("uf"),
        "has_email": trimmed("email") != "",
        "has_phone": digits("telefone_1") != "",
        "size": size_class(),
        "legal_form": F.col("natureza_juridica"),
        "capital_digits": F.floor(F.log10(as_amount("capital_social") + 1)),
    }
    tokens = F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )
    examples = sites.withColumns({"label": is_closed(), "tokens": tokens})
    return _train_and_score(
        examples, out and f"{out}/learn_closure_risk", model, smoothing=50
    )


def _train_and_score(
    examples: DataFrame, folder: str | None, model: str | None, smoothing: float
) -> DataFrame:
    spark = examples.sparkSession
    examples = materialize(
        examples.selectExpr(
            "cnpj",
            "int(label) AS label",
            "right(company, 1) IN ('0', '1') AS is_test",
            "tokens",
        )
    )
    weights = materialize(
        spark.read.parquet(model)
        if model
        else fit_weights(examples.filter("NOT is_test"), smoothing)
    )
    scored = score_rows(examples, weights, ["cnpj", "label", "is_test"])
    if folder:
        metrics = _evaluate_model(materialize(scored.filter("is_test")))
        log.info("Quality on the test rows: %s", metrics)
        with replacing(spark, folder) as target:
            write_table(weights, f"{target}/model")
            files.write_text(
                spark, f"{target}/quality.json", json.dumps(metrics, indent=2)
            )
    return scored


def _evaluate_model(test_df: DataFrame) -> dict:
    stats = test_df.selectExpr(
        "count_if(label = 1) AS n_positive",
        "count_if(label = 0) AS n_negative",
        "avg(pow(score - label, 2)) AS brier_score",
    ).first()
    has_both_classes = stats.n_positive > 0 and stats.n_negative > 0
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
        if has_both_classes
        else None
    )
    return stats.asDict() | {"area_under_roc": auc}
