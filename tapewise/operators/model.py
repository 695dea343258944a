"""Probability that a contract reaches over-90 status, learned from its terms and borrower.

One row per contract (non-null id) with its first row's rate, disbursement,
origination month and number of installments, plus product, rating, state and
sector.  A logistic regression (Spark ML, trained with distributed gradient
aggregation) is fit on contracts whose hash falls in the training share and
scored on all, so held-out contracts measure how well the ranking generalises.
Contracts too young to have been over 90 days late have no label and are scored only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions import key_sieve

CATEGORICAL = ["product", "rating", "state", "sector"]
HASHED_FEATURES = 1 << 12
NUMERIC = ["rate", "log_disbursed", "n_installments", "orig_month"]


def contract_features(snapshot: DataFrame, over_days: int = 90) -> DataFrame:
    """Per contract: terms at origination, borrower attributes and the label.

    The label is 1 if an installment ever was over `over_days` late, paid since
    or not, and null while no installment is old enough for that.

    `snapshot` holds the rows of a portfolio.  It may also hold whole contracts, with
    the portfolio's rows marked in `selected`; one late installment then counts for
    its contract, selected or not, and `contract_over` may be told for each row alone.

    Counts and flags have a fixed size and need no sorted rows.  Terms are then picked
    from the few rows that may be the first of their contract.
    """
    first = F.struct("rate", "disbursed", "orig_date", "product", "rating", "state", "sector")
    paid_late = F.col("is_paid") & (F.datediff("pay_date", "due_date") > over_days)
    old_enough = F.datediff("snapshot_date", "due_date") > over_days
    rows = snapshot.where(F.col("contract_id").isNotNull())
    chosen = F.col("selected") if "selected" in snapshot.columns else F.lit(True)
    per = rows.groupBy("contract_id").agg(
        F.count(F.when(chosen, 1)).alias("n_installments"),
        F.when(F.bool_or(F.col("contract_over") | (chosen & F.coalesce(paid_late, F.lit(False)))), 1)
        .when(F.bool_or(chosen & old_enough), 0).alias("label")).where("n_installments > 0")
    rows = rows.where(chosen)
    early, _ = key_sieve.split(rows, rows.groupBy("contract_id").agg(F.min("row_seq").alias("row_seq")), ["row_seq"])
    terms = early.groupBy("contract_id").agg(F.min_by(first, "row_seq").alias("f"))
    return per.join(terms, "contract_id", "left").select(
        "contract_id", F.col("label").cast("double").alias("label"),
        F.coalesce(F.col("f.rate"), F.lit(0.0)).alias("rate"),
        F.log1p(F.greatest(F.coalesce(F.col("f.disbursed"), F.lit(0.0)), F.lit(0.0))).alias("log_disbursed"),
        F.col("n_installments").cast("double"),
        F.coalesce(F.year("f.orig_date") * 12 + F.month("f.orig_date"), F.lit(0)).cast("double").alias("orig_month"),
        *[F.coalesce(F.col(f"f.{c}"), F.lit("(none)")).alias(c) for c in CATEGORICAL])


def is_holdout(key: str = "contract_id", test_share: float = 0.2):
    """Deterministic split by hashing the contract id."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(1000)) < int(test_share * 1000)


def default_probability_model(snapshot: DataFrame, test_share: float = 0.2, max_iter: int = 30) -> DataFrame:
    """Score every contract: probability of reaching over-90, its label and whether it was held out."""
    # One row per contract, read by every fitting pass and by scoring: kept after its first use
    # (recomputed from its lineage if an executor is lost).
    feats = contract_features(snapshot).withColumn("holdout", is_holdout(test_share=test_share)).cache()
    # Categories are hashed into a fixed number of features: no label list is
    # gathered on the driver, however many distinct (free-text) values there are.
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="cat_vec", numFeatures=HASHED_FEATURES,
                           categoricalCols=CATEGORICAL)
    num = VectorAssembler(inputCols=NUMERIC, outputCol="num_raw")
    scale = StandardScaler(inputCol="num_raw", outputCol="num_vec", withMean=True, withStd=True)
    asm = VectorAssembler(inputCols=["num_vec", "cat_vec"], outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=0.01, standardization=False)
    model = Pipeline(stages=[hasher, num, scale, asm, lr]).fit(
        feats.where(~F.col("holdout") & F.col("label").isNotNull()))
    scored = model.transform(feats)
    return scored.select("contract_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("probability"), "holdout")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on held-out contracts."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label")
    return ev.evaluate(scored.where("holdout and label is not null").select(F.col("probability"), F.col("label").cast("double")))
