"""Model-input table and MLlib training presets.

The feature table is built in one pass per split from fitted state that
was learned on the train rows only: card statistics, the sparse-column
plan, fill values, label vocabularies, target encodings and dense codes of
the derived keys. Fitted tables are small (per column, or per column and
value); the per-value ones are joined with a size-checked broadcast.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import features as fx
from cardwatch.operators import preprocess as pp
from cardwatch.operators.velocity import apply_entity_stats, entity_stats
from cardwatch.runtime import join_small, stored
from cardwatch.sources.tables import clean_nan

KEY, LABEL, SPLIT = "TransactionID", "isFraud", "split"
# Fitting a tree takes many short passes: fewer rows than this are not worth a task, and more
# tasks than cores only wait for each other, as long as a task's rows fit in memory.
ROWS_PER_TASK = 10_000
MOST_ROWS_PER_TASK = 250_000


@dataclass
class FittedFeatures:
    """Everything learned on the train rows that the feature table needs."""

    plan: dict = field(default_factory=dict)
    numeric_fills: dict = field(default_factory=dict)
    string_fills: dict = field(default_factory=dict)
    label_codes: dict = field(default_factory=dict)
    target_columns: list = field(default_factory=list)
    encodings: DataFrame | None = None
    prior: float = 0.0
    codes: DataFrame | None = None
    card_stats: DataFrame | None = None
    raw_schema: dict = field(default_factory=dict)

    TABLES = ("encodings", "codes", "card_stats")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write everything to the new folder ``path``."""
        state = {name: value for name, value in vars(self).items() if name not in self.TABLES}
        spark.createDataFrame([(json.dumps(state),)], "value string").write.text(f"{path}/state")
        for name in self.TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedFeatures:
        state = json.loads(spark.read.text(f"{path}/state").first()[0])
        return cls(**state, **{name: spark.read.parquet(f"{path}/{name}") for name in cls.TABLES})


CODE_COLUMNS = ["card1_card2", "card1_addr1", "card_type_bank", "P_emaildomain_domain", "R_emaildomain_domain"]


def raw_features(df: DataFrame) -> DataFrame:
    """Features computed from raw values before any filling."""
    cols = df.columns
    v = fx.family(cols, "V")
    d = fx.family(cols, "D")
    derived = {
        "transaction_hour": fx.transaction_hour(),
        "transaction_day": fx.transaction_day(),
        "transaction_week": fx.transaction_week().cast("double"),
        "TransactionAmt_log": fx.amount_log(),
        "TransactionAmt_cents": fx.amount_cents().cast("double"),
        **{name: F.col(name) for name in ("v_mean", "v_std", "v_max", "v_min", "v_missing", "v_nonzero")},
        **(fx.row_range(d, "D") if len(d) >= 2 else {}),
        **fx.composite_keys(df),
        **fx.email_features(),
    }
    return fx.with_row_stats(df, v, "v").select(*cols, *[e.alias(n) for n, e in derived.items()])


def fit(train: DataFrame, raw_columns: list[str]) -> FittedFeatures:
    """Learn every fitted table from the train rows (with raw features).
    ``raw_columns`` names the columns that they were computed from."""
    fitted = FittedFeatures(raw_schema=train.select([c for c in raw_columns if c not in (KEY, LABEL, SPLIT)]).schema.jsonValue())
    base_cols = [c for c in train.columns if c not in (KEY, LABEL, SPLIT) and c not in CODE_COLUMNS]
    base = train.select(KEY, LABEL, *base_cols)
    plan_rows = pp.sparse_column_plan(base).collect()
    fitted.plan = {r["column"]: r["action"] for r in plan_rows}
    fills = pp.fill_values(base, plan_rows, exact=True).collect()
    fitted.numeric_fills = {r["column"]: r["fill_number"] for r in fills if r["kind"] == "numeric"}
    fitted.string_fills = {r["column"]: r["fill_text"] for r in fills if r["kind"] == "string"}
    types = {f.name: f.dataType for f in base.schema.fields}
    strings = [c for c in pp.kept_columns(base, plan_rows) if isinstance(types[c], T.StringType) and c not in CODE_COLUMNS]
    vocab = pp.category_vocabulary(base, strings).cache()
    labels = vocab.where("route = 'label'").select("column", "value", "code").collect()  # <= 50 per column
    for r in labels:
        fitted.label_codes.setdefault(r["column"], {})[r["value"]] = r["code"]
    targets = {r["column"] for r in vocab.where("route = 'target'").select("column").distinct().collect()}
    fitted.target_columns = [c for c in strings if c in targets]
    enc = pp.target_encoding(base, fitted.target_columns, fitted.string_fills)
    fitted.encodings = enc.where(F.col("value").isNotNull()).select("column", "value", "encoded")
    prior = train.where(F.col(LABEL).isNotNull()).agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
    fitted.prior = float(prior or 0.0)
    fitted.codes = pp.dense_codes(train, CODE_COLUMNS)
    fitted.card_stats = entity_stats(train, "card1", "TransactionAmt")
    vocab.unpersist()
    return fitted


def request_rows(items: DataFrame, fitted: FittedFeatures, keys=("request_id", "item_pos")) -> DataFrame:
    """Parsed request items with the raw columns that training had, after ``keys``:
    fields of the request, then extras of the same name. What is absent or of another type is
    null, as a missing value in training."""

    def cell(column: T.StructField):
        if column.name in items.columns:
            return F.col(column.name).try_cast(column.dataType)
        text = F.get_json_object(F.concat(F.lit('{"v":'), F.col("extras")[column.name], F.lit("}")), "$.v")
        return text.try_cast(column.dataType)

    columns = T.StructType.fromJson(fitted.raw_schema)
    return clean_nan(items.select(*keys, *[cell(c).alias(c.name) for c in columns]))


def transform(df: DataFrame, fitted: FittedFeatures, keys=(KEY, SPLIT, LABEL)) -> tuple[DataFrame, list[str]]:
    """Numeric model inputs of any rows, from fitted state only, after ``keys``."""
    out = apply_entity_stats(df, fitted.card_stats, "card1", "TransactionAmt")
    for c in CODE_COLUMNS:
        codes = fitted.codes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = join_small(out, codes, c, "left")
    for c in fitted.target_columns:
        enc = fitted.encodings.where(F.col("column") == c).select(F.col("value").alias("_tv"), F.col("encoded").alias(f"{c}_te"))
        fill = fitted.string_fills.get(c, pp.MISSING_TEXT)
        out = out.withColumn("_tv", F.coalesce(F.col(c), F.lit(fill)))
        out = join_small(out, enc, "_tv", "left").drop("_tv")
    types = {f.name: f.dataType for f in df.schema.fields}
    selected = [F.col(k) for k in keys]
    names = []
    for c, action in fitted.plan.items():
        if action == "drop" or c not in types:
            continue
        if action == "flag":
            selected.append(F.col(c).isNull().cast("double").alias(f"{c}_is_missing"))
            names.append(f"{c}_is_missing")
        if isinstance(types[c], T.NumericType):
            filled = F.coalesce(F.col(c).cast("double"), F.lit(fitted.numeric_fills.get(c, 0.0) or 0.0))
            selected.append(fx.zero_fill(filled).alias(c))
            names.append(c)
        elif c in fitted.label_codes:
            vocab = F.create_map(*[x for k, v in sorted(fitted.label_codes[c].items()) for x in (F.lit(k), F.lit(v))])
            filled = F.coalesce(F.col(c), F.lit(fitted.string_fills.get(c, pp.MISSING_TEXT)))
            selected.append(F.coalesce(F.try_element_at(vocab, filled), F.lit(-1)).cast("double").alias(c))
            names.append(c)
        elif c in fitted.target_columns:
            selected.append(F.coalesce(F.col(f"{c}_te"), F.lit(fitted.prior)).alias(f"{c}_te"))
            names.append(f"{c}_te")
    for c in ["card1_amt_mean", "card1_amt_std", "card1_tx_count", "amt_vs_card_mean"]:
        selected.append(fx.zero_fill(c).alias(c))
        names.append(c)
    for c in CODE_COLUMNS:
        selected.append(F.coalesce(F.col(f"{c}_code"), F.lit(-1)).cast("double").alias(f"{c}_code"))
        names.append(f"{c}_code")
    return out.select(*selected), names


def weighted(df: DataFrame, pos_weight: float, label: str = LABEL) -> DataFrame:
    """Add ``weight``: ``pos_weight`` for positives, 1 for negatives."""
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))


def gbt_preset(light: bool = False, max_iter: int = 500, seed: int = 42) -> GBTClassifier:
    """Boosted-tree presets: the main one (depth 6, 80% rows) and the light
    one (depth 5, at least 20 rows per leaf, all rows); both learn at 0.05
    with 80% of the features per split."""
    common = dict(
        labelCol="label", featuresCol="features", weightCol="weight", maxIter=max_iter, stepSize=0.05,
        featureSubsetStrategy="0.8", seed=seed, maxBins=64,
    )
    if light:
        return GBTClassifier(maxDepth=5, minInstancesPerNode=20, subsamplingRate=1.0, **common)
    return GBTClassifier(maxDepth=6, subsamplingRate=0.8, **common)


def forest_preset(num_trees: int = 200, seed: int = 42) -> RandomForestClassifier:
    """Random forest used to rank inputs (200 trees, depth 8). Rows keep the node that they
    have reached in each tree, instead of going down from the root at every level."""
    return RandomForestClassifier(
        labelCol="label", featuresCol="features", weightCol="weight", numTrees=num_trees, maxDepth=8, seed=seed, maxBins=64, cacheNodeIds=True
    )


def fitting_tasks(rows: int, cores: int) -> int:
    """Number of tasks that ``rows`` are dealt to while trees are fitted."""
    return max(1, min(-(-rows // ROWS_PER_TASK), cores), -(-rows // MOST_ROWS_PER_TASK))


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df``, with its rows dealt to all cores (by ``keys``, if given) when a few tasks would
    hold most of them. A file that was written in one piece is read by one task, however
    long its rows take afterwards."""
    sizes = df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    rows, most = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = fitting_tasks(rows, cores)
    return df.repartition(tasks, *keys) if most * min(tasks, cores) > 2 * rows else df


def fit_classifier(train: DataFrame, features: list[str], estimator, selected: list[str] | None = None) -> PipelineModel:
    """Assemble the inputs and fit ``estimator`` on labelled train rows, from a
    stored table of vectors, labels and weights. The model takes all ``features``; with
    ``selected``, a stage of its own keeps only those."""
    prepare = [VectorAssembler(inputCols=features, outputCol="features" if selected is None else "all_features", handleInvalid="keep")]
    if selected is not None:
        prepare.append(VectorSlicer(inputCol="all_features", outputCol="features", indices=[features.index(c) for c in selected]))
    data = train.where(F.col(LABEL).isNotNull()).withColumn("label", F.col(LABEL).cast("double"))
    narrow = stored(PipelineModel(prepare).transform(data).select("features", "label", "weight"), "vectors")
    tasks = fitting_tasks(narrow.count(), train.sparkSession.sparkContext.defaultParallelism)
    return PipelineModel([*prepare, estimator.fit(dealt(narrow).coalesce(tasks))])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Fraud probability of every row."""
    return model.transform(df).withColumn("score", vector_to_array(F.col("probability"))[1])
