"""Flight-delay jobs: late-arrival label, reproducible keyed split, rule metrics, exact and
binned ROC areas, feature encoding, and a logistic-regression classifier (plain and
cross-validated).

The split is a hash of the flight id, so repeated rows of one flight always land on the
same side and the split does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.classify import (
    classifier_pipeline, feature_table, index_strings, keyed_split, score, threshold_label, tune,
)
from tessera.operators.metrics import (
    binned_roc_auc, classification_metrics, confusion_counts, roc_auc, with_rates,
)
from tessera.operators.places import first_rows
from tessera.session import fresh_path, materialize, read_table
from tessera.sources.files import read_typed_csv

FEATURE_INPUTS = ["flight_id", "DayofMonth", "DayOfWeek", "Carrier", "OriginAirportID",
                  "DestAirportID", "DepDelay"]
RULE_THRESHOLD = 15
FLIGHT_SCHEMA = ("flight_id long, DayofMonth int, DayOfWeek int, Carrier string, OriginAirportID int, "
                 "DestAirportID int, DepDelay int, ArrDelay int")


def flights_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The raw flights from a folder of comma-separated files with headers."""
    return read_typed_csv(spark, folder, FLIGHT_SCHEMA)


def labelled(flights: DataFrame) -> DataFrame:
    """The classifier's columns plus ``label`` (ArrDelay strictly above 15)."""
    return threshold_label(flights.select(*FEATURE_INPUTS, "ArrDelay"), "ArrDelay").drop("ArrDelay")


def used_rows(flights: DataFrame) -> DataFrame:
    """Labelled, split rows whose label and DepDelay are both present."""
    return keyed_split(labelled(flights), "flight_id").filter(
        F.col("label").isNotNull() & F.col("DepDelay").isNotNull()
    )


def test_rule(flights: DataFrame) -> DataFrame:
    """Used test rows with the departure-delay rule's prediction."""
    test = used_rows(flights).filter(F.col("split") == "test")
    return test.withColumn("prediction", (F.col("DepDelay") > RULE_THRESHOLD).cast("int"))


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def flight_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with the classifier's columns and its late-arrival label."""
    return labelled(_flights(spark, data_dir))


def flight_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its hash bucket and side of the 70/30 split."""
    return keyed_split(_flights(spark, data_dir).select("flight_id"), "flight_id")


def flight_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and usable rows per split side."""
    df = keyed_split(labelled(_flights(spark, data_dir)), "flight_id")
    usable = F.col("label").isNotNull() & F.col("DepDelay").isNotNull()
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(usable).alias("n_used"))


def flight_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of ``DepDelay > 15`` on the test set."""
    return classification_metrics(test_rule(_flights(spark, data_dir)), "label", "prediction")


def flight_metrics_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule's metrics per carrier on the test set."""
    counts = confusion_counts(test_rule(_flights(spark, data_dir)), "label", "prediction", by=["Carrier"])
    return with_rates(counts)


def flight_rule_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of DepDelay as a score for late arrival on the test set."""
    test = used_rows(_flights(spark, data_dir)).filter(F.col("split") == "test")
    return roc_auc(test, "label", "DepDelay")


def flight_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of DepDelay on the test set from at most 1000 score bins, with exact
    class counts."""
    test = used_rows(_flights(spark, data_dir)).filter(F.col("split") == "test")
    auc = binned_roc_auc(test, "label", "DepDelay", num_bins=1000)
    counts = test.agg(F.count_if(F.col("label") == 1).alias("n_pos"),
                      F.count_if(F.col("label") == 0).alias("n_neg"))
    return counts.select(F.lit(auc).cast("double").alias("auc"), "n_pos", "n_neg")


def flight_carrier_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier index by falling frequency among used training rows."""
    train = used_rows(_flights(spark, data_dir)).filter(F.col("split") == "train")
    return index_strings(train, "Carrier", "idx")


def flight_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-slot feature array of every used flight, fitted on the training side."""
    return feature_table(used_rows(_flights(spark, data_dir)))


def _report(spark: SparkSession, scored: DataFrame, used: DataFrame, model, out: str) -> None:
    """Write split counts, the metric table, the raw-score ROC area and the model."""
    used.groupBy("split").count().write.mode("overwrite").parquet(f"{out}/split_counts")
    classification_metrics(scored, "label", "prediction").write.mode("overwrite").parquet(f"{out}/metrics")
    roc_auc(scored, "label", "raw_score").write.mode("overwrite").parquet(f"{out}/roc_auc")
    model.write().overwrite().save(f"{out}/model")


def base_scores(spark: SparkSession, used: DataFrame) -> DataFrame:
    """Used test flights scored by the plain model; its reports and the model are written."""
    train, test = used.filter("split = 'train'"), used.filter("split = 'test'")
    model = classifier_pipeline(reg_param=0.3, max_iter=10).fit(train)
    scored = score(model, test).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    scored = materialize(spark, scored.select("flight_id", "label", "probability", "raw_score", "prediction"), "base_scores")
    _report(spark, scored, used, model, fresh_path(spark, "flight_classifier"))
    return scored


def tuned_scores(spark: SparkSession, used: DataFrame) -> DataFrame:
    """As :func:`base_scores` for the cross-validated model, with its chosen setting."""
    train, test = used.filter("split = 'train'"), used.filter("split = 'test'")
    model, (reg, iters, thr) = tune(train)
    scored = score(model, test).select(
        "flight_id", "label", "probability", "raw_score", (F.col("probability") > F.lit(thr)).cast("int").alias("prediction"),
        F.lit(float(reg)).alias("reg_param"), F.lit(int(iters)).alias("max_iter"), F.lit(float(thr)).alias("threshold"))
    scored = materialize(spark, scored, "tuned_scores")
    _report(spark, scored, used, model, fresh_path(spark, "flight_tuned_classifier"))
    return scored


def _stored_used(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(spark, used_rows(_flights(spark, data_dir)), "used_flights")


def flight_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (10 iterations, regularisation 0.3) trained on the training
    side; each used test flight with its probability and prediction."""
    return base_scores(spark, _stored_used(spark, data_dir)).drop("raw_score")


def flight_delay_tuned_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-validated grid search, best setting refitted; test flights scored."""
    return tuned_scores(spark, _stored_used(spark, data_dir)).drop("raw_score")


def flight_delay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the classifier on the test flights."""
    return classification_metrics(flight_delay_classifier(spark, data_dir), "label", "prediction")


def flight_most_likely_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 test flights that the classifier holds most likely to arrive late, ties by flight
    id; repeated rows of a flight count once."""
    scored = flight_delay_classifier(spark, data_dir).dropDuplicates(["flight_id"])
    found = first_rows(scored, 100, F.col("probability").desc(), F.col("flight_id"))
    return found.select("rank", "flight_id", "label", "probability", "prediction")


def flight_delay_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and ROC area of the plain and the tuned classifier on the same test flights."""
    used = _stored_used(spark, data_dir)
    out = None
    for name, scored in (("base", base_scores(spark, used)), ("tuned", tuned_scores(spark, used))):
        area = roc_auc(scored, "label", "probability").select(F.lit("AUR").alias("metric"), F.col("auc").alias("value"))
        rows = classification_metrics(scored, "label", "prediction").unionByName(area).select(F.lit(name).alias("model"), "metric", "value")
        out = rows if out is None else out.unionByName(rows)
    return out
