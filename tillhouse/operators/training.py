"""Train the order and cashier risk models on audited checkouts. Saved pipelines include feature preprocessing."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, try_divide, when

from tillhouse.concurrency import cached
from tillhouse.operators.alerts import ALERT_THRESHOLD
from tillhouse.operators.scoring import RiskModel
from tillhouse.sources.readers import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSpec:
    """A model's audit label column and its features as SQL expressions. Null features are imputed as 0."""

    label: str
    features: Mapping[str, str]


def _share(fraction: str) -> str:
    return f"least(greatest({fraction}, 0), 1)"


def _log_scale(amount: str) -> str:
    """Log-transform the absolute value, since amounts span orders of magnitude and returns are negative."""
    return f"log1p(abs(double({amount})))"


_DISCOUNT_SHARE = _share("try_divide(double(discount), double(subtotal_amount))")

ORDER_MODEL_SPEC = ModelSpec(
    "label_order_anomaly",
    {
        "discount_share": _DISCOUNT_SHARE,
        "deep_discount": f"pow({_DISCOUNT_SHARE}, 4)",
        "units": _log_scale("total_quantity"),
        "bulk_units": "least(greatest(total_quantity - 10, 0), 50)",
        "lines": _log_scale("item_count"),
        "subtotal": _log_scale("subtotal_amount"),
        "member": "upper(customer_loyalty_tier) IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')",
    },
)
CASHIER_MODEL_SPEC = ModelSpec(
    "label_cashier_promo_abuse",
    {
        "checkouts": _log_scale("cashier_1h_txn_count"),
        "promo_rate": "cashier_1h_promo_rate",
        "override_rate": "cashier_1h_manual_override_count / cashier_1h_txn_count",
        "overrides": _log_scale("cashier_1h_manual_override_count"),
        "discount_depth": _share("cashier_1h_avg_discount_pct / 100"),
        "own_discount": _share(
            "try_divide(double(discount), double(discount + total))"
        ),
        "own_override": "manual_discount_flag",
        "own_promo_code": "upper(promo_code_applied) <> 'NONE'",
    },
)


def _build_uniform_prior_examples(empty_df: DataFrame, label_column: str) -> DataFrame:
    """Build fallback training data for a uniform prior: one row per class, with null features."""
    labels = create_local_df(empty_df.sparkSession, [(0,), (1,)], f"{label_column} int")
    return empty_df.unionByName(labels, allowMissingColumns=True)


def fit_model(examples: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit a logistic regression pipeline on the examples labelled 0 or 1."""
    feature_exprs = {
        f"_feature_{name}": expression for name, expression in spec.features.items()
    }
    feature_sql = ", ".join(
        f"coalesce(double({expression}), 0) AS {name}"
        for name, expression in feature_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        LogisticRegression(labelCol=spec.label, regParam=0.001, maxIter=25, tol=1e-4),
    ]
    with cached(examples.filter(col(spec.label).isin(0, 1))) as labelled_df:
        if labelled_df.isEmpty():
            log.warning(
                "no example has a %s to learn from, so the model gives even odds",
                spec.label,
            )
            return Pipeline(stages=stages).fit(
                _build_uniform_prior_examples(labelled_df, spec.label)
            )
        return Pipeline(stages=stages).fit(labelled_df)


def as_risk_model(model: PipelineModel) -> RiskModel:
    """Wrap a fitted classifier as a risk model that scores rows by their probability of class 1."""

    def score(df: DataFrame) -> DataFrame:
        risk_score = get(vector_to_array(col("probability")), 1)
        return model.transform(df).select(*df.columns, risk_score.alias("risk_score"))

    return score


def load_risk_model(path: str) -> RiskModel:
    """Load a saved classifier as a risk model for batch and streaming scoring."""
    return as_risk_model(PipelineModel.load(path))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Evaluate ``risk_score`` against ``label``, returning one row with ROC AUC and alert precision and recall."""
    labelled_df = predictions.filter(col("label").isin(0, 1))
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk_score", labelCol="label"
    ).evaluate(labelled_df)
    is_alert = col("risk_score") >= ALERT_THRESHOLD
    is_positive = col("label") == 1
    return labelled_df.agg(
        count("*").alias("audited_rows"),
        count_if(is_positive).alias("positive_rows"),
        when(F.min("label") < F.max("label"), roc_auc).alias("area_under_roc"),
        try_divide(count_if(is_alert & is_positive), count_if(is_alert)).alias(
            "alert_precision"
        ),
        try_divide(count_if(is_alert & is_positive), count_if(is_positive)).alias(
            "alert_recall"
        ),
    )
