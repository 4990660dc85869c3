"""Price jobs: ticks reduced to daily means per series, a 30-observed-day holdout, per-
series scaling, one small recurrent model per series, and scoring of held-out days and
forecast requests with the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import epoch_to_date
from tessera.operators.forecast import fit_forecasters, forecast, load_models, save_models
from tessera.operators.timeseries import (
    daily_mean, holdout_tail, min_max_scale, next_step_pairs, scale_bounds, with_bounds,
)
from tessera.session import fresh_path, materialize, read_table

HOLDOUT_DAYS = 30


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks").select("series", "Timestamp", "Weighted_Price")


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_mean(_ticks(spark, data_dir))


def split_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_tail(daily(spark, data_dir), HOLDOUT_DAYS)


def stored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split daily series written once to the shared folder; the model jobs read
    it several times, and it is small next to the ticks."""
    return materialize(spark, split_days(spark, data_dir), "price_daily_split")


def ticks_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, row count and value count per series and UTC day."""
    return daily(spark, data_dir)


def ticks_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed day of each series marked 'train' or 'test' (last 30)."""
    return split_days(spark, data_dir)


def ticks_scale_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series min and max of training means, and the number of training days."""
    return scale_bounds(split_days(spark, data_dir))


def ticks_next_step_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled (day, next training day) pairs per series."""
    s = split_days(spark, data_dir)
    return next_step_pairs(s, scale_bounds(s)).select("series", "day", "next_day", "x", "y")


def train_models(spark: SparkSession, split: DataFrame, path: str) -> DataFrame:
    """Fit one model per series on its training pairs, store the table at ``path`` and
    return it as read back (so later steps never retrain)."""
    pairs = next_step_pairs(split, scale_bounds(split))
    save_models(fit_forecasters(pairs), path)
    return load_models(spark, path)


def price_forecast_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: per series lo, hi, n_pairs and the 29 network parameters."""
    return train_models(spark, stored_split(spark, data_dir), fresh_path(spark, "price_models"))


def price_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models trained, stored, and loaded back from storage for scoring."""
    split = stored_split(spark, data_dir)
    trained = train_models(spark, split, fresh_path(spark, "price_models"))
    copy = fresh_path(spark, "price_models_copy")
    save_models(trained, copy)
    return load_models(spark, copy)


def price_forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-observed-day forecasts of every held-out day but the last, per series with a
    model, in price units, beside the actual next-day mean."""
    split = stored_split(spark, data_dir)
    models = train_models(spark, split, fresh_path(spark, "price_models"))
    pairs = next_step_pairs(split, models.select("series", "lo", "hi"), part="test")
    out = forecast(pairs.select("series", "day", "next_day", "mean_price", "next_mean"),
                   models, "mean_price")
    return out.select("series", "day", "next_day", F.col("next_mean").alias("actual"),
                      F.col("prediction").alias("predicted"))


def forecast_errors(split: DataFrame, models: DataFrame) -> DataFrame:
    """Per series with a model: the mean absolute errors on its test days of the model (``mae``)
    and of repeating each day's mean (``naive_mae``)."""
    pairs = next_step_pairs(split, models.select("series", "lo", "hi"), part="test")
    return forecast(pairs.select("series", "mean_price", "next_mean"), models, "mean_price").groupBy("series").agg(
        F.avg(F.abs(F.col("prediction") - F.col("next_mean"))).alias("mae"),
        F.avg(F.abs(F.col("mean_price") - F.col("next_mean"))).alias("naive_mae"))


def backtest_folds(days: DataFrame, test_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Each series' days once for every fold that they train or test.

    Fold 1 tests the last ``test_days`` days, fold 2 those before, and so on; all earlier days
    train. Only folds that two days or more train are kept. ``run`` names the series and fold.
    """
    latest = Window.partitionBy("series").orderBy(F.col("day").desc())
    aged = days.withColumn("tested", F.floor((F.row_number().over(latest) - 1) / test_days).cast("int") + 1)
    aged = aged.withColumn("n", F.count("*").over(Window.partitionBy("series")))
    rows = aged.select("series", "day", "mean_price", "tested", "n", F.explode(F.sequence(F.lit(1), "tested")).alias("fold"))
    return rows.where(F.col("n") - F.col("fold") * test_days >= 2).select(
        "series", "fold", F.concat_ws("\n", "series", "fold").alias("run"), "day", "mean_price",
        F.when(F.col("tested") == F.col("fold"), "test").otherwise("train").alias("split"))


def price_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and fold of 30 test days: the errors of a model trained on all days before."""
    observed = daily(spark, data_dir).where("mean_price is not null").select("series", "day", "mean_price")
    folds = materialize(spark, backtest_folds(observed), "price_folds")
    split = folds.select(F.col("run").alias("series"), "day", "mean_price", "split")
    models = train_models(spark, split, fresh_path(spark, "price_fold_models"))
    tested = folds.where("split = 'test'").groupBy("series", "fold", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    errors = forecast_errors(split, models).join(models.select("series", "n_pairs"), "series").withColumnRenamed("series", "run")
    return tested.join(errors, "run").select("series", "fold", "first_day", "last_day", "n_pairs", "mae", "naive_mae")


def ticks_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per series and UTC day: opening, highest, lowest and closing price, the traded
    volumes and the volume-weighted price.

    Repeated rows count once. Null and NaN are missing values; a column without any is null.
    """
    values = ["Open", "High", "Low", "Close", "Volume_Asset", "Volume_Currency", "Weighted_Price"]
    ticks = read_table(spark, data_dir, "price_ticks").select("series", "Timestamp", *values).distinct()
    ticks = ticks.select("series", "Timestamp", epoch_to_date(F.col("Timestamp")).alias("day"),
                         *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in values])
    # Of the ticks in one second the smallest price counts, also for the closing price.
    first = F.min(F.when(F.col("Open").isNotNull(), F.struct("Timestamp", "Open")))["Open"]
    last = -F.max(F.when(F.col("Close").isNotNull(), F.struct("Timestamp", (-F.col("Close")).alias("down"))))["down"]
    both = F.col("Volume_Asset").isNotNull() & F.col("Volume_Currency").isNotNull()
    total = lambda c: F.sum(F.when(both, F.col(c)))
    return ticks.groupBy("series", "day").agg(
        first.alias("open"), F.max("High").alias("high"), F.min("Low").alias("low"), last.alias("close"),
        F.sum("Volume_Asset").alias("volume_asset"), F.sum("Volume_Currency").alias("volume_currency"),
        F.try_divide(total("Volume_Currency"), total("Volume_Asset")).alias("vwap"))


def price_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series with a model: the forecast after its last observed day, and the mean
    absolute errors on the held-out days of the model and of repeating each day's mean."""
    split = stored_split(spark, data_dir)
    models = train_models(spark, split, fresh_path(spark, "price_models"))
    days = split.filter(F.col("mean_price").isNotNull())
    last = days.groupBy("series").agg(F.max(F.struct("day", "mean_price")).alias("last")).select(
        "series", "last.day", F.col("last.mean_price").alias("price"))
    return forecast(last, models, "price").join(forecast_errors(split, models), "series", "left").select(
        "series", "day", "price", F.col("prediction").alias("forecast"), "mae", "naive_mae")


def serve(requests: DataFrame, models: DataFrame, rejected_path: str) -> DataFrame:
    """Answer every element of every request with the stored models.

    Requests of series without a model are written apart to ``rejected_path``, also those
    with NULL or empty instances, which have no rows in the result.
    """
    requests.join(models.select("series"), "series", "left_anti").select("request_id", "series") \
        .write.parquet(rejected_path)
    elements = requests.select("request_id", "series", F.posexplode("instances").alias("pos", "instance"))
    return forecast(elements, models, "instance").select(
        "request_id", "series", F.col("pos").cast("int").alias("pos"), "instance", "prediction")


def price_forecast_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests answered element by element with each series' stored model."""
    models = train_models(spark, stored_split(spark, data_dir), fresh_path(spark, "price_models"))
    requests = read_table(spark, data_dir, "forecast_requests")
    return serve(requests, models, fresh_path(spark, "requests_without_model"))


__all__ = [
    "ticks_daily_mean", "ticks_holdout_split", "ticks_scale_bounds", "ticks_next_step_pairs",
    "price_forecast_train", "price_model_roundtrip", "price_forecast_holdout",
    "price_forecast_serve", "min_max_scale", "with_bounds",
]
