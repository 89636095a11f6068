"""Which feed A accounts get deactivated: a logistic regression on account attributes.

Labels: trimmed acct_status 'D' is 1, 'A' is 0, other rows are left out and
exact repeats count once. Accounts whose userid ends in 0 or 1 are held out
for scoring; the rest train the model. Features are categorical attributes
(lower-cased plan and dealer, country) and presence flags (email, phone,
dealer); status columns and change stamps are not used. Training and scoring
are Spark ML stages, distributed over the account table. The fitted model is written
to the run folder and scores as read back: in memory it holds its training summary, and
with that the session, which cannot be sent to tasks once it has observed a query.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import new_run_dir

CATEGORIES = ["plan", "dealer", "country", "group"]
FLAGS = ["no_email", "no_phone", "no_dealer", "no_plan", "no_domain"]


def deactivation_labels(userfile: DataFrame) -> DataFrame:
    st = F.trim("acct_status")
    return (userfile.distinct().where(st.isin("A", "D"))
            .withColumn("label", (st == F.lit("D")).cast("int"))
            .withColumn("held_out", F.substring("userid", -1, 1).isin("0", "1")))


def _features(df: DataFrame) -> DataFrame:
    email = F.lower(F.trim("email"))
    return df.select(
        "*",
        F.coalesce(F.lower("plancode"), F.lit("(none)")).alias("plan"),
        F.coalesce(F.lower("reseller"), F.lit("(none)")).alias("dealer"),
        F.coalesce(F.upper(F.trim("country")), F.lit("(none)")).alias("country_key"),
        F.lower("export_group_id").alias("group"),
        (email.isNull() | email.isin("", "na", "n/a") | ~email.contains("@")).cast("double").alias("no_email"),
        F.col("phone").isNull().cast("double").alias("no_phone"),
        (F.col("reseller").isNull() | F.col("reseller").endswith("9999")).cast("double").alias("no_dealer"),
        F.col("plancode").isNull().cast("double").alias("no_plan"),
        F.col("domain").isNull().cast("double").alias("no_domain"),
    ).drop("country").withColumnRenamed("country_key", "country")


def predict_account_deactivation(userfile: DataFrame) -> DataFrame:
    """Held-out accounts with their label and a deactivation score in [0, 1]."""
    data = _features(deactivation_labels(userfile))
    train, test = data.where(~F.col("held_out")), data.where(F.col("held_out"))
    stages = [StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_ix" for c in CATEGORIES], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES] + FLAGS, outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)]
    path = new_run_dir(userfile.sparkSession, "deactivation_model")
    Pipeline(stages=stages).fit(train).save(path)
    scored = PipelineModel.load(path).transform(test)
    return scored.select("userid", "export_group_id", "label",
                         vector_to_array("probability")[1].cast("double").alias("score"))
