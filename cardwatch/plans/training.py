"""Training jobs: the model-input table and the MLlib classifier presets,
fitted on the train split and scored on validation and test rows."""

from __future__ import annotations

import statistics

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import explain as ex
from cardwatch.operators import quality as q
from cardwatch.operators import training as tr
from cardwatch.operators.oversample import smote
from cardwatch.operators.splits import time_split
from cardwatch.operators.tree_shap import explained_inputs, transaction_contributions
from cardwatch.plans.preprocess import split_merged
from cardwatch.runtime import saved, stored
from cardwatch.sources import requests as rq
from cardwatch.sources.tables import score_requests, transactions


def _write_preprocessing(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the preprocessing on the train split and write it to ``path``."""
    merged = split_merged(spark, data_dir, spread=True)
    # Written once, as every fitting step reads them.
    rows = stored(tr.raw_features(merged.where(F.col("split") == "train")), "train-features")
    tr.fit(rows, merged.columns).save(spark, path)


def preprocessing_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder with the fitted preprocessing of the transactions, the newest one. If there is
    none it is fitted, without preparing the model inputs of all transactions."""
    return saved(spark, "preprocessing", data_dir, lambda path: _write_preprocessing(spark, data_dir, path))


def _write_inputs(spark: SparkSession, data_dir: str, path: str, anew: bool) -> None:
    """Write the model inputs of all splits to ``path``, one partition each, with the
    preprocessing that made them: the saved one or, if there is none or ``anew`` is set, one
    fitted on the train split."""
    merged = split_merged(spark, data_dir, spread=True)
    # Written once, as every fitting step reads them.
    rows = stored(tr.raw_features(merged), "merged-splits")
    train = rows.where(F.col("split") == "train")
    own = saved(spark, "preprocessing", data_dir, lambda new: tr.fit(train, merged.columns).save(spark, new), anew)
    fitted = tr.FittedFeatures.load(spark, own)
    fitted.save(spark, f"{path}/preprocessing")
    tr.transform(rows, fitted)[0].write.partitionBy("split").parquet(f"{path}/splits")


def inputs_folder(spark: SparkSession, data_dir: str, anew: bool = False) -> str:
    """Folder with the fitted preprocessing and the model inputs of the transactions.
    They are made once for a data folder, or ``anew``."""
    return saved(spark, "model-inputs", data_dir, lambda path: _write_inputs(spark, data_dir, path, anew), anew)


def read_inputs(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    table = spark.read.parquet(f"{path}/splits")
    names = [c for c in table.columns if c not in (tr.KEY, tr.SPLIT, tr.LABEL)]
    return table.select(tr.KEY, tr.SPLIT, tr.LABEL, *names), names


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric model inputs of every split, from state fitted on train. Fits anew; later
    jobs on the same data use this fit."""
    return read_inputs(spark, inputs_folder(spark, data_dir, anew=True))[0]


def preprocess_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train, validation and test rows with the same columns, one partition
    per split, beside the preprocessing that was fitted on train. Fits anew; later jobs
    on the same data use this fit."""
    return spark.read.parquet(f"{inputs_folder(spark, data_dir, anew=True)}/splits")


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every valid transaction in the scoring requests, from the
    saved preprocessing of the training data."""
    fitted = tr.FittedFeatures.load(spark, preprocessing_folder(spark, data_dir))
    items = rq.validate_items(rq.parse_items(score_requests(spark, data_dir))).where("valid")
    rows = tr.raw_features(stored(tr.request_rows(items, fitted), "request-rows"))
    return tr.transform(rows, fitted, keys=("request_id", "item_pos"))[0]


def train_model(spark: SparkSession, data_dir: str, estimator, path: str) -> DataFrame:
    """Fit ``estimator`` on the train split and save it in the new folder
    ``path``, beside its preprocessing. Returns the model inputs of all splits."""
    inputs = inputs_folder(spark, data_dir)
    tr.FittedFeatures.load(spark, f"{inputs}/preprocessing").save(spark, f"{path}/preprocessing")
    table, names = read_inputs(spark, inputs)
    train = table.where(F.col("split") == "train")
    # A repeated identity repeats its transaction, which still counts once.
    w = q.class_weights(train.select("TransactionID", "isFraud").distinct()).first()["pos_weight"]
    tr.fit_classifier(tr.weighted(train, w), names, estimator).write().save(f"{path}/model")
    return table


def saved_model(spark: SparkSession, data_dir: str, name: str, estimator, anew: bool = False) -> PipelineModel:
    """The classifier saved as ``name`` for the data folder, trained if there is none."""
    path = saved(spark, name, data_dir, lambda path: train_model(spark, data_dir, estimator, path), anew)
    return PipelineModel.load(f"{path}/model")


def held_out_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of the validation and test rows."""
    return read_inputs(spark, inputs_folder(spark, data_dir))[0].where(F.col("split").isin("val", "test"))


def _scored(spark: SparkSession, data_dir: str, name: str, estimator) -> DataFrame:
    scored = tr.score(saved_model(spark, data_dir, name, estimator, anew=True), held_out_inputs(spark, data_dir))
    # A transaction with repeated identity rows is scored once per row;
    # keep one score per transaction.
    return scored.groupBy("TransactionID", "split").agg(F.max("score").alias("score"))


def gbt_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted boosted trees (500 trees, depth 6, rate 0.05, 80% rows
    and features, seed 42) scored on validation and test rows."""
    return _scored(spark, data_dir, "gbt-weighted", tr.gbt_preset(light=False))


def gbt_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second boosted-tree preset (depth 5, 20 rows per leaf, all rows)."""
    return _scored(spark, data_dir, "gbt-light", tr.gbt_preset(light=True))


def _write_selection(spark: SparkSession, data_dir: str, path: str) -> None:
    """Rank the model inputs with a random forest and write the result to ``path``."""
    table, names = read_inputs(spark, inputs_folder(spark, data_dir))
    train = table.where((F.col("split") == "train") & F.col("isFraud").isNotNull()).cache()
    counts = {r["isFraud"]: r["count"] for r in train.groupBy("isFraud").count().collect()}
    n = sum(counts.values())
    weight = F.lit(1.0)
    for cls, c in counts.items():
        weight = F.when(F.col("isFraud") == cls, F.lit(n / (2.0 * c))).otherwise(weight)
    model = tr.fit_classifier(train.withColumn("weight", weight), names, tr.forest_preset())
    imp = model.stages[-1].featureImportances.toArray().tolist()  # one value per input
    cut = statistics.median(imp) if imp else 0.0
    rows = [(f, float(v), bool(v >= cut)) for f, v in zip(names, imp)]
    spark.createDataFrame(rows, "feature string, importance double, selected boolean").write.parquet(path)


def forest_selection(spark: SparkSession, data_dir: str, anew: bool = False) -> DataFrame:
    """Importance of every model input and whether it is selected; made once for a data
    folder, or ``anew``."""
    path = saved(spark, "forest-selection", data_dir, lambda path: _write_selection(spark, data_dir, path), anew)
    return spark.read.parquet(path)


def forest_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest importance of every model input on the train split
    (200 trees, depth 8, classes weighted ``n / (2 * n_class)``); inputs at
    or above the median importance are selected. Fits anew; later jobs on the same data
    use this selection."""
    return forest_selection(spark, data_dir, anew=True)


def explained_model(spark: SparkSession, data_dir: str, estimator=None) -> PipelineModel:
    """The saved boosted trees that the explanations are about: the main preset, or the
    one given."""
    name = "gbt-weighted" if estimator is None else f"trees-{estimator.getMaxIter()}"
    return saved_model(spark, data_dir, name, estimator or tr.gbt_preset())


def explanation_report(spark: SparkSession, data_dir: str, estimator=None) -> DataFrame:
    """Which inputs the boosted trees rely on, and why they score the first frauds among the
    validation and test transactions as they do. See :func:`operators.explain.report`."""
    rows = held_out_inputs(spark, data_dir)
    attributions = stored(explained_inputs(explained_model(spark, data_dir, estimator), rows, tr.KEY), "attributions")
    frauds = rows.where(F.col(tr.LABEL) == 1).select(tr.KEY, "TransactionDT").distinct()
    return ex.report(attributions, frauds.orderBy("TransactionDT", tr.KEY).limit(5).select(tr.KEY))


def tree_attributions(spark: SparkSession, data_dir: str, estimator=None) -> DataFrame:
    """What each model input adds to the log-odds of fraud that the boosted trees give
    every validation and test transaction, in exact Shapley values."""
    model = explained_model(spark, data_dir, estimator)
    return transaction_contributions(model, held_out_inputs(spark, data_dir), tr.KEY)


SMOTE_FEATURES = ["TransactionAmt", "C1", "C2", "C13", "C14", "D1", "V13", "V20", "V33"]


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic frauds for the train split, until frauds reach a tenth of the others."""
    rows = time_split(transactions(spark, data_dir, ["TransactionDT", "isFraud", *SMOTE_FEATURES]))
    return smote(rows.where(F.col("split") == "train"), SMOTE_FEATURES)
