"""Predict how an application ends from the lines it logged.

The lines say it in words: failed applications tell more often of task trouble,
killed ones of queue pressure. Features are therefore how many of an application's
lines hold each word, the level among them. Words are hashed into a fixed number of
columns, so that neither an application with very many lines nor a growing
vocabulary makes its row longer, and counts enter as logarithms. A multinomial
logistic regression (Spark MLlib, trained with distributed aggregation) learns from
finished applications; a hash of the application's key holds out a share of them for
evaluation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import words
from loglens.operators.checkpoints import materialize

# Share of finished applications held out from training, by hash of their key.
HOLDOUT_PERCENT = 20

WORD_COLUMNS = 256


def word_features(lines: DataFrame, key: str) -> DataFrame:
    """`key, features`: per application, the logarithm of its number of lines in each word column."""
    said = F.concat_ws(" ", "log_level", "message")
    columns = F.array_distinct(F.transform(words(said), lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_COLUMNS)).cast("int")))
    counts = lines.select(key, F.explode(columns).alias("column")).groupBy(key, "column").agg(F.count(F.lit(1)).alias("lines"))
    logs = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column", F.log1p("lines")))).alias("logs"))
    every = F.sequence(F.lit(0), F.lit(WORD_COLUMNS - 1))
    return logs.select(key, F.transform(every, lambda i: F.coalesce(F.try_element_at("logs", i), F.lit(0.0))).alias("features"))


def predict_outcomes(lines: DataFrame, applications: DataFrame, key: str = "app_id") -> DataFrame:
    """`key, final_status, predicted_status, confidence, holdout` per row of `applications`.

    `lines` has the application's `key`, `log_level` and `message`; `applications` has one
    row per `key` with its `final_status`. Applications whose status is NULL are still
    running: they are predicted but never trained on. Those without lines are
    predicted too, as what is likeliest when nothing was logged. If no finished
    application is left to learn from, predictions are NULL. The feature table
    is written once, since fitting reads it many times.
    """
    silent = F.array_repeat(F.lit(0.0), WORD_COLUMNS)
    rows = materialize(
        applications.select(key, "final_status")
        .join(word_features(lines.where(F.col(key).isNotNull()), key), key, "left")
        .withColumn("features", F.coalesce("features", silent))
        .withColumn("holdout", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(100)) < HOLDOUT_PERCENT)
    ).withColumn("features", array_to_vector("features"))
    finished = rows.where("final_status is not null and not holdout")
    if finished.isEmpty():
        unknown = {"predicted_status": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")}
        return rows.withColumns(unknown).select(key, "final_status", "predicted_status", "confidence", "holdout")
    statuses = StringIndexer(inputCol="final_status", outputCol="label").fit(finished)
    model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=100).fit(statuses.transform(finished))
    named = IndexToString(inputCol="prediction", outputCol="predicted_status", labels=statuses.labels)
    return named.transform(model.transform(rows)).select(
        key, "final_status", "predicted_status", F.array_max(vector_to_array("probability")).alias("confidence"), "holdout"
    )
