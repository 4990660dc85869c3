"""Late-arrival classifier: labels, keyed split, feature encoding and MLlib pipelines."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, MinMaxScaler, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_bucket
from tessera.session import materialize

CATEGORICAL = ["DayofMonth", "DayOfWeek", "OriginAirportID", "DestAirportID"]
MAX_CATEGORIES = 20


def threshold_label(df: DataFrame, col: str, threshold: float = 15, name: str = "label") -> DataFrame:
    """1 when ``col`` is strictly above ``threshold``, 0 when at or below, NULL when
    missing (NULL or NaN)."""
    c = F.col(col)
    missing = c.isNull() | F.isnan(c.cast("double"))
    return df.withColumn(name, F.when(missing, None).otherwise((c > threshold).cast("int")))


def keyed_split(df: DataFrame, key: str, train_share: int = 70, seed: int = 42) -> DataFrame:
    """Add ``bucket`` (0-99, from an MD5 of the key) and ``split`` ('train'/'test')."""
    b = md5_bucket(F.col(key), seed)
    return df.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") < train_share, "train").otherwise("test")
    )


def index_strings(df: DataFrame, col: str, name: str = "idx") -> DataFrame:
    """Per distinct non-NULL value of ``col``: its count ``n`` and ``idx``, 0 for the most
    frequent, ties by value ascending (the order MLlib's StringIndexer uses).

    The ranking window runs over one row per category, not over the data.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return rank_by_count(counts, col, name)


def rank_by_count(counts: DataFrame, col: str, name: str) -> DataFrame:
    """Add ``name``, the rank from 0 of each value of ``col`` by falling ``n``, then by value."""
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    return counts.select(col, "n", (F.row_number().over(w) - 1).cast("int").alias(name))


def category_counts(train: DataFrame) -> DataFrame:
    """Per column (``slot`` 0 for Carrier, then ``CATEGORICAL``) and value, as text: its number
    of rows ``n`` and their least and greatest DepDelay. One pass gathers all that the
    features are fitted on."""
    texts = F.array(*[F.col(c).cast("string") for c in ["Carrier", *CATEGORICAL]])
    return (train.select("DepDelay", F.posexplode(texts).alias("slot", "value")).groupBy("slot", "value")
            .agg(F.count("*").alias("n"), F.min("DepDelay").alias("lo"), F.max("DepDelay").alias("hi")))


def small_domains(counts: DataFrame, max_categories: int = MAX_CATEGORIES) -> dict[str, list[int]]:
    """For each of the ``CATEGORICAL`` columns with at most ``max_categories`` distinct training
    values, those values in ascending order. Only these few values reach the driver."""
    known = counts.filter("slot > 0 AND value IS NOT NULL")
    small = known.groupBy("slot").count().filter(F.col("count") <= max_categories)
    out: dict[str, list[int]] = {}
    for slot, value in known.join(small, "slot").select("slot", F.col("value").cast("int")).sort("slot", "value").collect():
        out.setdefault(CATEGORICAL[slot - 1], []).append(value)
    return out


def feature_table(used: DataFrame) -> DataFrame:
    """The six-slot feature array per used row, fitted on the ``split == 'train'`` rows.

    Slots: carrier index, DayofMonth, DayOfWeek, OriginAirportID, DestAirportID, scaled
    DepDelay. A slot with at most 20 distinct training values becomes the value's
    ascending rank; DepDelay is min-max scaled with training bounds (0.5 when constant),
    unclipped. Rows with a carrier or mapped value unseen in training are dropped.
    """
    train = used.filter(F.col("split") == "train")
    counts = materialize(used.sparkSession, category_counts(train), "category_counts")
    lo, hi = counts.agg(F.min("lo"), F.max("hi")).first()
    domains = small_domains(counts)
    carriers = rank_by_count(counts.filter("slot = 0 AND value IS NOT NULL").withColumnRenamed("value", "Carrier"),
                             "Carrier", "carrier_idx").drop("n")
    slots, keep = [F.col("carrier_idx").cast("double")], F.lit(True)
    for c in CATEGORICAL:
        if c in domains:
            pos = F.array_position(F.array(*[F.lit(v) for v in domains[c]]), F.col(c))
            keep = keep & (pos > 0)
            slots.append((pos - 1).cast("double"))
        else:
            slots.append(F.col(c).cast("double"))
    span = (hi - lo) if hi is not None and hi != lo else None
    scaled = F.lit(0.5) if span is None else (F.col("DepDelay") - F.lit(lo)) / F.lit(float(span))
    slots.append(scaled.cast("double"))
    return used.join(carriers, "Carrier").filter(keep).select(
        "flight_id", "split", "label", F.array(*slots).alias("features")
    )


def feature_stages() -> list:
    """MLlib stages: carrier indexing, assembly of the categorical slots, category
    indexing of slots with at most 20 values, assembly and min-max scaling of DepDelay and
    final assembly. Every row gets features: a missing number takes the training median, a
    missing or unseen carrier or category an index of its own."""
    filled = [f"{c}_filled" for c in CATEGORICAL]
    return [
        StringIndexer(inputCol="Carrier", outputCol="carrier_idx", handleInvalid="keep"),
        Imputer(inputCols=CATEGORICAL, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=["carrier_idx", *filled], outputCol="cat_raw"),
        VectorIndexer(inputCol="cat_raw", outputCol="cat", maxCategories=MAX_CATEGORIES,
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["DepDelay"], outputCol="num_raw"),
        MinMaxScaler(inputCol="num_raw", outputCol="num"),
        VectorAssembler(inputCols=["cat", "num"], outputCol="features"),
    ]


def classifier_pipeline(reg_param: float = 0.3, max_iter: int = 10, threshold: float = 0.5) -> Pipeline:
    """The feature stages followed by logistic regression."""
    return Pipeline(stages=[*feature_stages(), LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
        elasticNetParam=0.0, threshold=threshold)])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add raw prediction, class-1 ``probability`` and ``prediction`` columns."""
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array("probability")[1]) \
              .withColumn("raw_score", vector_to_array("rawPrediction")[1])


def tune(train: DataFrame, reg_params=(0.3, 0.1), max_iters=(10, 5), thresholds=(0.4, 0.3),
         folds: int = 2, seed: int = 42, parallelism: int = 4):
    """Cross-validated grid search by ROC area of raw scores; the best setting (earliest on
    ties) is refitted on all of ``train``. Returns the fitted PipelineModel and the chosen
    ``(reg_param, max_iter, threshold)``.

    Features are fitted once. A threshold cannot change the area, so settings that differ
    only in it tie, and the first threshold is chosen without fitting the others.
    """
    features = Pipeline(stages=feature_stages()).fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0,
                            threshold=thresholds[0])
    grid = (ParamGridBuilder().addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.maxIter, list(max_iters)).build())
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, numFolds=folds, seed=seed,
                        evaluator=BinaryClassificationEvaluator(labelCol="label"),
                        parallelism=parallelism)
    found = cv.fit(features.transform(train).select("features", "label"))
    chosen = grid[max(range(len(grid)), key=lambda i: (found.avgMetrics[i], -i))]
    model = PipelineModel(stages=[*features.stages, found.bestModel])
    return model, (chosen[lr.regParam], chosen[lr.maxIter], thresholds[0])
