"""Forecasting jobs: fit per-ticker models, evaluate them, and predict closes.

Facts are written once per run (they feed bounds, windows and the actuals),
so each job reads a stored table instead of recomputing the sentiment
pipeline. Scaler bounds come from each ticker's training rows only and are
stored with its model; every later scaling of that ticker reuses them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.operators import features as FE
from tickertone.operators import forecast as FC
from tickertone.operators import metrics as M
from tickertone.operators.lstm import ForecasterConfig
from tickertone.operators.prices import as_date, latest_bar_day, lookback_bounds
from tickertone.operators.sentiment import DEFAULT_END, DEFAULT_START
from tickertone.plans.sentiment import facts_frame
from tickertone.session import checkpoint_root, run_folder
from tickertone.sources import store
from tickertone.sources.tables import read_table

TRAIN_FRACTION = 0.8


def store_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write facts (one row per ticker and day) and read them back."""
    facts.select("ticker", "day", "close", "sentiment_index").write.parquet(path)
    return facts.sparkSession.read.schema(schemas.DAILY_FACTS).parquet(path)


def training_rows(facts: DataFrame, length: int = FE.WINDOW_LENGTH, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """The facts that training windows use: the first ``length`` + floor(fraction*m) of each ticker, which has
    m = n - ``length`` windows. The first test day follows them."""
    w = Window.partitionBy("ticker").orderBy("day")
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    m = F.greatest(n - length, F.lit(0))
    used = (facts.withColumn("_rn", F.row_number().over(w))
            .withColumn("_keep", length + F.floor(F.lit(fraction) * m)))
    return used.where(F.col("_rn") <= F.col("_keep")).drop("_rn", "_keep")


def training_bounds(facts: DataFrame, length: int = FE.WINDOW_LENGTH,
                    fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Scaler bounds from the rows that the training windows use."""
    return FE.scaler_bounds(training_rows(facts, length, fraction))


def split_windows(facts: DataFrame, bounds: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Training windows scaled with ``bounds``, labelled train or test in time order."""
    windows = FE.training_windows(FE.minmax_scale(facts, bounds))
    return FE.chronological_split(windows, fraction)


def fit(facts: DataFrame, config: ForecasterConfig | None = None, profile: str = "historical",
        fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Fit one model per ticker on the first ``fraction`` of its windows; bounds from the rows they use."""
    rows = training_rows(facts, fraction=fraction)
    bounds = FE.scaler_bounds(rows)
    return FC.fit_forecasters(FE.minmax_scale(rows, bounds), bounds, config, profile)


def facts_fingerprint(facts: DataFrame) -> str:
    """A content fingerprint of the facts: row count plus order-free sums of 64-bit row hashes."""
    h = F.xxhash64("ticker", "day", "close", "sentiment_index")
    row = facts.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(h).alias("x"),
                    F.sum((h % 1000000007).cast("decimal(38,0)")).alias("s")).first()
    return f"{row['n']}-{(row['x'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}-{row['s'] or 0}"


def train_and_store(spark: SparkSession, facts: DataFrame, out: str,
                    config: ForecasterConfig | None = None, profile: str = "historical",
                    reuse: bool = True, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Fit per-ticker models and store them; returns the stored table.

    Training is deterministic (per-ticker seeds, inputs in day order), so
    models are filed below the checkpoint root under a fingerprint of the
    facts and the config. With ``reuse``, a job finding complete models for the same
    facts and config loads them instead of fitting again.
    """
    cfg = config or ForecasterConfig()
    key = f"{facts_fingerprint(facts)}|{cfg.to_json()}|{profile}|{fraction}"
    digest = hashlib.sha256(key.encode()).hexdigest()
    path = f"{checkpoint_root(spark)}/model_registry/{digest[:32]}" if reuse else f"{out}/models"
    if reuse:
        try:
            return store.load_models(spark, path)
        except store.IncompleteModelsError:
            pass
    store.save_models(fit(facts, cfg, profile, fraction), path)
    return store.load_models(spark, path)


def _historical(spark, tables_dir, out, as_of=None, days: int | None = None, classifier=None):
    """Store the daily facts up to ``as_of`` (by default the latest bar), ``days`` back or from the index's first day."""
    bars = read_table(spark, tables_dir, "price_bars")
    end = as_of or latest_bar_day(bars).first()[0] or DEFAULT_END
    start, end = lookback_bounds(end, days) if days else (DEFAULT_START, end)
    return store_facts(facts_frame(spark, tables_dir, classifier, start, end), f"{out}/facts")


def train_forecasters(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      config: ForecasterConfig | None = None, **history) -> DataFrame:
    """Fit and store one forecaster per ticker; returns the stored models table."""
    out = output_dir or run_folder(spark, "train_forecasters")
    return train_and_store(spark, _historical(spark, tables_dir, out, **history), out, config)


def scored_test_rows(facts: DataFrame, models: DataFrame) -> DataFrame:
    """Test windows with actual close, previous actual close and predicted close."""
    bounds = FC.model_bounds(models)
    test = split_windows(facts, bounds).where(F.col("split") == "test")
    pred = FC.predict_windows(test, models)
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("day"))
    actual = facts.select("ticker", "day", F.col("close").alias("actual"), prev.alias("prev"))
    return pred.join(actual, ["ticker", "day"]).select(
        "ticker", "day", "actual", F.col("predicted_close").alias("predicted"), "prev")


def evaluate_forecasters(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         config: ForecasterConfig | None = None, **history) -> DataFrame:
    """RMSE, MAPE, MAE and directional accuracy per ticker on its last fifth of windows."""
    out = output_dir or run_folder(spark, "evaluate_forecasters")
    facts = _historical(spark, tables_dir, out, **history)
    models = train_and_store(spark, facts, out, config)
    return M.evaluate(scored_test_rows(facts, models))


def predict_close(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                  config: ForecasterConfig | None = None, **history) -> DataFrame:
    """One predicted close per window and ticker, in price units."""
    out = output_dir or run_folder(spark, "predict_close")
    facts = _historical(spark, tables_dir, out, **history)
    models = train_and_store(spark, facts, out, config)
    windows = FE.inference_windows(FE.minmax_scale(facts, FC.model_bounds(models)))
    return FC.predict_windows(windows, models).select("ticker", "day", "predicted_close")


def forecast_next(facts: DataFrame, models: DataFrame) -> DataFrame:
    """Next-session close per ticker from the frame ending on its latest day, stamped with that day."""
    scaled = FE.minmax_scale(facts, FC.model_bounds(models))
    return FC.predict_windows(FE.latest_window(scaled, include_last=True), models).select(
        "ticker", F.col("day").alias("last_day"), "predicted_close")


def forecast_next_close(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        config: ForecasterConfig | None = None, **history) -> DataFrame:
    """Forecast the next session's close per ticker."""
    out = output_dir or run_folder(spark, "forecast_next_close")
    facts = _historical(spark, tables_dir, out, **history)
    return forecast_next(facts, train_and_store(spark, facts, out, config))


def save_load_models(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     config: ForecasterConfig | None = None, **history) -> DataFrame:
    """Fit, save and reload the models; the reloaded table is returned."""
    out = output_dir or run_folder(spark, "save_load_models")
    models = train_and_store(spark, _historical(spark, tables_dir, out, **history), out, config)
    return models.select("ticker", "config", F.size("weights").alias("n_weights"), "weights",
                         "losses", "train_windows", *FC.MODEL_BOUNDS)


def append_predictions(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       config: ForecasterConfig | None = None, **history) -> DataFrame:
    """Append test-window predictions (date, float close) to the predictions table."""
    out = output_dir or run_folder(spark, "append_predictions")
    facts = _historical(spark, tables_dir, out, **history)
    models = train_and_store(spark, facts, out, config)
    scored = scored_test_rows(facts, models).select(
        "ticker", "day", F.col("predicted").alias("predicted_close"))
    store.append_predictions(scored, f"{out}/predictions")
    return store.read_predictions(spark, f"{out}/predictions")


def batch_predict_close(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        config: ForecasterConfig | None = None, models_dir: str | None = None) -> DataFrame:
    """Predict each day's close from the live daily-facts store and saved models, and append.

    The store is filled from the price and post topics. Rows without a close
    are dropped and a missing sentiment counts as 0 before windowing. With ``models_dir``, the
    models saved there are used and nothing is fitted; without it, models are first fitted on the store's
    facts and saved.
    """
    from tickertone.plans.live_streams import live_sentiment_update

    out = output_dir or run_folder(spark, "batch_predict_close")
    live = live_sentiment_update(spark, tables_dir, f"{out}/store")
    facts = store_facts(live.where(F.col("close").isNotNull())
                        .fillna({"sentiment_index": 0.0}), f"{out}/facts")
    models = (store.load_models(spark, models_dir) if models_dir
              else train_and_store(spark, facts, out, config, profile="live"))
    store.append_predictions(predict_from(facts, models), f"{out}/predictions")
    return store.read_predictions(spark, f"{out}/predictions")


def predict_from(facts: DataFrame, models: DataFrame, after=None) -> DataFrame:
    """Predicted close of every fact day later than ``after``, from saved models and the 30 facts before the day."""
    windows = FE.inference_windows(FE.minmax_scale(facts, FC.model_bounds(models)))
    if after is not None:
        windows = windows.where(F.col("day") > F.lit(after))
    return FC.predict_windows(windows, models)


def train_schedule(spark: SparkSession, facts: DataFrame, trained_to: dt.date, models_dir: str,
                   config: ForecasterConfig | None = None) -> None:
    """Fit every ticker on all its facts up to ``trained_to`` and save the models in ``models_dir``."""
    known = facts.where(F.col("day") <= F.lit(trained_to))
    store.save_models(fit(known, config, "scheduled", fraction=1.0), models_dir)


def predict_schedule(spark: SparkSession, facts: DataFrame, trained_to: dt.date, models_dir: str) -> DataFrame:
    """Forecasts for the fact days after ``trained_to`` from the models saved in ``models_dir``, without fitting.

    Columns: ticker, day, close, predicted_close, trained_rows (facts that the model was fitted on).
    """
    models = store.load_models(spark, models_dir)
    rows = models.select("ticker", (F.col("train_windows") + FE.WINDOW_LENGTH).alias("trained_rows"))
    return (predict_from(facts, models, trained_to).join(facts.select("ticker", "day", "close"), ["ticker", "day"])
            .join(rows, "ticker").select("ticker", "day", "close", "predicted_close", "trained_rows"))


def scheduled_forecasts(spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of=None, trained_to=None,
                        days: int = 1095, classifier=None, config: ForecasterConfig | None = None) -> DataFrame:
    """Retrain on ``days`` calendar days up to ``trained_to``, save the models, and predict the days up to ``as_of`` with them.

    ``as_of`` is the latest bar day unless given, and ``trained_to`` 30 calendar days earlier. Run
    ``predict_schedule`` alone to forecast later days from the same models.
    """
    out = output_dir or run_folder(spark, "scheduled_forecasts")
    end = as_date(as_of or latest_bar_day(read_table(spark, tables_dir, "price_bars")).first()[0] or DEFAULT_END)
    last = as_date(trained_to) if trained_to else end - dt.timedelta(days=30)
    facts = store_facts(facts_frame(spark, tables_dir, classifier, last - dt.timedelta(days=days), end), f"{out}/facts")
    train_schedule(spark, facts, last, f"{out}/models", config)
    predict_schedule(spark, facts, last, f"{out}/models").write.parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")


def ablation(spark: SparkSession, facts: DataFrame, out: str, config: ForecasterConfig | None = None) -> DataFrame:
    """Test errors per ticker of forecasts from sentiment and close, from the close alone, and of the previous close.

    The second forecaster has the same layout, windows and seed; its sentiment is 0 on every day.
    """
    blind = facts.withColumn("sentiment_index", F.lit(0.0))
    errors = None
    for name, seen in (("sentiment", facts), ("close_only", blind)):
        scored = scored_test_rows(seen, train_and_store(spark, seen, out, config))
        if errors is None:
            previous = scored.withColumn("predicted", F.col("prev"))
            tests = scored.groupBy("ticker").agg(F.count("*").alias("test_windows"), F.min("day").alias("first_test_day"))
            errors = tests.join(_errors(previous, "previous"), "ticker")
        errors = errors.join(_errors(scored, name), "ticker")
    names = ("sentiment", "close_only", "previous")
    return errors.select("ticker", "test_windows", "first_test_day", *[f"{m}_{n}" for m in ("rmse", "mape") for n in names])


def _errors(scored: DataFrame, name: str) -> DataFrame:
    return M.evaluate(scored).select("ticker", F.col("rmse").alias(f"rmse_{name}"), F.col("mape").alias(f"mape_{name}"))


def sentiment_ablation(spark: SparkSession, tables_dir: str, output_dir: str | None = None, classifier=None,
                       config: ForecasterConfig | None = None) -> DataFrame:
    """Whether sentiment improves the forecast over the close alone, and over repeating the previous close."""
    out = output_dir or run_folder(spark, "sentiment_ablation")
    facts = store_facts(facts_frame(spark, tables_dir, classifier), f"{out}/facts")
    ablation(spark, facts, out, config).write.parquet(f"{out}/errors")
    return spark.read.parquet(f"{out}/errors")


def backtest(facts: DataFrame, config: ForecasterConfig | None = None, folds: int = 3,
             first_fraction: float = 0.5, length: int = FE.WINDOW_LENGTH) -> DataFrame:
    """Walk-forward evaluation: per ticker with m windows, fold k trains on the windows before
    cut_k = floor((first_fraction + k * (1 - first_fraction) / folds) * m) and is scored on the
    windows up to the next cut (the last fold runs to the end).

    Each (ticker, fold) is scaled with bounds from its own training rows and fitted in its own
    task. Returns ticker, fold, train_windows, test_windows and the four error metrics.
    """
    checkpoint_root(facts.sparkSession)
    w = Window.partitionBy("ticker").orderBy("day")
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    numbered = (facts.withColumn("_i", F.row_number().over(w) - 1)
                .withColumn("_m", F.greatest(n - length, F.lit(0))))

    ratio = Fraction(first_fraction).limit_denominator(10 ** 6)

    def cut(k):
        # floor(m * (first + k * (1 - first) / folds)) in exact integer arithmetic.
        num = ratio.numerator * folds + k * (ratio.denominator - ratio.numerator)
        return F.expr(f"(_m * {num}) div {ratio.denominator * folds}")

    copies = numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    cuts = F.array(*[cut(k) for k in range(folds)] + [F.col("_m")])
    copies = (copies.withColumn("_lo", F.element_at(cuts, F.col("fold") + 1))
              .withColumn("_hi", F.element_at(cuts, F.col("fold") + 2))
              .withColumn("key", F.concat_ws("#", "ticker", F.col("fold").cast("string"))))
    keyed = copies.select(F.col("key").alias("ticker"), "day", "close", "sentiment_index", "_i", "_lo", "_hi")
    bounds = FE.scaler_bounds(keyed.where(F.col("_i") < F.col("_lo") + length))
    scaled = FE.minmax_scale(keyed.select("ticker", "day", "close", "sentiment_index"), bounds)
    spans = keyed.select("ticker", "day", "_i", "_lo", "_hi")
    windows = FE.training_windows(scaled, length).join(spans, ["ticker", "day"])
    j = F.col("_i") - length
    train = scaled.join(spans.where(F.col("_i") < F.col("_lo") + length), ["ticker", "day"])
    test = windows.where((j >= F.col("_lo")) & (j < F.col("_hi"))).select("ticker", "day", "x")
    # Fitted once: the models are checkpointed before they are used.
    models = FC.fit_forecasters(train, bounds, config).checkpoint(eager=True)
    pred = FC.predict_windows(test, models)
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("day"))
    actual = keyed.select("ticker", "day", F.col("close").alias("actual"), prev.alias("prev"))
    scored = pred.join(actual, ["ticker", "day"]).select(
        "ticker", "day", "actual", F.col("predicted_close").alias("predicted"), "prev")
    metrics = M.evaluate(scored).withColumnRenamed("rows", "test_windows")
    sizes = models.select("ticker", "train_windows")
    parts = F.split("ticker", "#")
    return (metrics.join(sizes, "ticker")
            .select(parts[0].alias("ticker"), parts[1].cast("int").alias("fold"), "train_windows",
                    "test_windows", "rmse", "mape", "mae", "direction"))


def backtest_forecasters(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         config: ForecasterConfig | None = None, folds: int = 3, **history) -> DataFrame:
    """Walk-forward evaluation of the forecaster per ticker over ``folds`` later blocks of windows."""
    out = output_dir or run_folder(spark, "backtest_forecasters")
    facts = _historical(spark, tables_dir, out, **history)
    result = backtest(facts, config, folds)
    result.write.parquet(f"{out}/backtest")
    return spark.read.parquet(f"{out}/backtest")
