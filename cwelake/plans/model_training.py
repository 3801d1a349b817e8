"""Training, selection, persistence and inspection of the code classifiers."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.operators import datasets as ds
from cwelake.operators import learners
from cwelake.operators import models as md
from cwelake.plans.datasets import balanced_corpus, mined_samples, read_function_jsonl
from cwelake.session import run_dir

BINARY = ["SAFE", "VULNERABLE"]
#: The two stages: a detector that weighs each class by the other's share, and a forest that names the CWE.
DETECTOR = {"detector": ("boosting", True, {"rounds": 200, "rate": .05, "depth": 5, "min_split": 10, "min_leaf": 5,
                                            "features": 256})}
CWE_FOREST = {"cwe": ("forest", True, {"trees": 150, "depth": 12, "min_split": 5, "min_leaf": 2})}
SNIPPET_FOREST = ("forest", True, {"trees": 100, "depth": 10, "min_split": 2, "min_leaf": 1})
#: Two-stage models have thousands of n-gram features, so they learn from fewer rows.
TWO_STAGE_ROWS = 6000


def _binary(samples: DataFrame) -> DataFrame:
    return samples.withColumn("label", F.when(F.col("vulnerable"), "VULNERABLE").otherwise("SAFE"))


def _table(spark: SparkSession, row: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(row, sort_keys=True, default=str),)], "metadata string").write.json(path)


def _select(spark: SparkSession, samples: DataFrame, labels: list[str], candidates: dict, out: str, folds: int) -> DataFrame:
    """Fit candidates on train rows, assess them on test rows, and save models, scores and metadata under ``out``.

    The one with the best weighted F1 is selected; on ties, the first listed.
    """
    samples.write.parquet(f"{out}/samples")
    samples = spark.read.parquet(f"{out}/samples")
    train, test = samples.where("split = 'train'"), samples.where("split = 'test'")
    fold_scores = md.fit_models(train, md.fit_features(train), labels, candidates, f"{out}/models", folds)
    scores = md.test_scores({name: md.load_classifier(spark, f"{out}/models", name) for name in candidates}, test, out)
    cv = fold_scores.groupBy("model").agg(F.avg("f1").alias("cv_f1_mean"), F.stddev_pop("f1").alias("cv_f1_std"))
    rows = {r.model: r.asDict() for r in md.assessment(scores).join(cv, "model", "left").collect()}  # one per candidate
    best = max(candidates, key=lambda name: rows[name]["weighted_f1"])
    train_rows = train.count()
    result = [{**rows[name], "train_rows": train_rows, "classes": len(labels), "selected": name == best}
              for name in candidates]
    _table(spark, {"selected": best, "labels": labels, "results": result}, f"{out}/metadata")
    return spark.createDataFrame(result, "model string, train_rows long, rows long, classes int, accuracy double, "
                                 "weighted_f1 double, binary_auc double, multiclass_auc double, cv_f1_mean double, "
                                 "cv_f1_std double, selected boolean")


def selected_classifier(spark: SparkSession, model_dir: str) -> md.Classifier:
    """The selected model of a training run, from its folder alone."""
    about = json.loads(spark.read.schema("metadata string").json(f"{model_dir}/metadata").first()["metadata"])
    return md.load_classifier(spark, f"{model_dir}/models", about["selected"])


def train_code_classifier(spark: SparkSession, tables_dir: str, output_dir: str | None = None, folds: int = 5,
                          candidates: dict | None = None) -> DataFrame:
    """Fit the candidates on the balanced corpus, cross-validate, select by test weighted F1, save."""
    out = output_dir or run_dir(spark, "code-classifier")
    result = _select(spark, _binary(balanced_corpus(spark, tables_dir)), BINARY, candidates or md.ACADEMIC, out, folds)
    return result.select("model", "train_rows", F.col("rows").alias("test_rows"), "accuracy", "weighted_f1",
                         F.col("binary_auc").alias("roc_auc"), "cv_f1_mean", "cv_f1_std", "selected")


def train_mined_classifier(spark: SparkSession, tables_dir: str, output_dir: str | None = None, folds: int = 5,
                           candidates: dict | None = None) -> DataFrame:
    """Fit classifiers of weakness types on chunks mined from repositories, after capping negatives and rare labels."""
    out = output_dir or run_dir(spark, "mined-classifier")
    mined = mined_samples(spark, tables_dir).withColumn(
        "sample_id", F.sha2(F.concat_ws("|", "repo", "path", F.col("chunk_index").cast("string"), "label"), 256))
    mined.write.parquet(f"{out}/mined")
    kept = ds.drop_rare_classes(ds.cap_negative_ratio(spark.read.parquet(f"{out}/mined")))
    labels = [r.label for r in ds.encode_labels(kept).orderBy("label_index").collect()]  # at most the rules' CWEs
    result = _select(spark, ds.split_samples(kept), labels, candidates or md.MINED, out, folds)
    return result.select("model", "classes", "accuracy", "weighted_f1", F.col("multiclass_auc").alias("roc_auc"),
                         "cv_f1_mean", "selected")


def train_two_stage_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          feature_set: str = "28") -> DataFrame:
    """Fit a detector of vulnerable functions and a classifier of their CWEs on shared features; save them together."""
    out = output_dir or run_dir(spark, "two-stage")
    ds.split_samples(read_function_jsonl(spark, tables_dir)).write.parquet(f"{out}/samples")
    samples = spark.read.parquet(f"{out}/samples")
    train, vulnerable = samples.where("split = 'train'"), samples.where("vulnerable")
    features = md.fit_features(train, feature_set, ngrams=(2, 5))
    named = vulnerable.where("split = 'train'")
    labels = [r.label for r in named.select("label").distinct().orderBy("label").collect()]  # one per CWE
    md.fit_models(_binary(train), features, BINARY, DETECTOR, f"{out}/detector", max_rows=TWO_STAGE_ROWS)
    md.fit_models(named, features, labels, CWE_FOREST, f"{out}/cwe", max_rows=TWO_STAGE_ROWS)
    detector, namer = load_two_stage(spark, out)
    md.test_scores({"detector": detector}, _binary(samples.where("split = 'test'")), f"{out}/detector")
    md.test_scores({"cwe": namer}, vulnerable.where("split = 'test'"), f"{out}/cwe")
    measured = None
    for stage, name, auc in ((1, "detector", "binary_auc"), (2, "cwe", "multiclass_auc")):
        found = md.assessment(spark.read.parquet(f"{out}/{name}/scores")).select(
            F.lit(stage).alias("stage"), F.col("rows").alias("test_rows"), F.explode(F.create_map(
                F.lit("accuracy"), "accuracy", F.lit("weighted_f1"), "weighted_f1", F.lit("roc_auc"), auc)).alias("metric", "value"))
        measured = found if measured is None else measured.unionAll(found)
    measured.write.parquet(f"{out}/assessment")
    return spark.read.parquet(f"{out}/assessment").select("stage", "metric", "value", "test_rows")


def load_two_stage(spark: SparkSession, model_dir: str) -> tuple[md.Classifier, md.Classifier]:
    """The detector and the CWE classifier of a two-stage training run."""
    return (md.load_classifier(spark, f"{model_dir}/detector", "detector"),
            md.load_classifier(spark, f"{model_dir}/cwe", "cwe"))


def _fit_detector(spark: SparkSession, tables_dir: str, out: str, name: str, learner: tuple, feature_set: str,
                  max_terms: int) -> DataFrame:
    """Fit one detector on features and text n-grams of the balanced corpus; returns its test scores."""
    _binary(balanced_corpus(spark, tables_dir)).write.parquet(f"{out}/samples")
    samples = spark.read.parquet(f"{out}/samples")
    train = samples.where("split = 'train'")
    features = md.fit_features(train, feature_set, ngrams=(1, 3), max_terms=max_terms)
    md.fit_models(train, features, BINARY, {name: learner}, f"{out}/models", max_rows=TWO_STAGE_ROWS)
    return md.test_scores({name: md.load_classifier(spark, f"{out}/models", name)}, samples.where("split = 'test'"), out)


def train_file_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit a forest on file profiles and text n-grams of the balanced corpus; returns its test scores."""
    out = output_dir or run_dir(spark, "file-model")
    return _fit_detector(spark, tables_dir, out, "file", md.MINED["random_forest"], "file", 1000)


def train_snippet_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None, learner: tuple = SNIPPET_FOREST) -> DataFrame:
    """Fit ``learner`` on the sixteen code flags and text n-grams of the balanced corpus; returns its test scores."""
    return _fit_detector(spark, tables_dir, output_dir or run_dir(spark, "snippet-model"), "snippet", learner, "16", 5000)


def load_snippet_model(spark: SparkSession, model_dir: str) -> md.Classifier:
    """The model that ``train_snippet_model`` saved."""
    return md.load_classifier(spark, f"{model_dir}/models", "snippet")


def load_file_model(spark: SparkSession, model_dir: str) -> md.Classifier:
    """The model that ``train_file_model`` saved."""
    return md.load_classifier(spark, f"{model_dir}/models", "file")


_TRAINED: dict[tuple, str] = {}


def model_folder(spark: SparkSession, tables_dir: str, train: Callable, **settings) -> str:
    """Folder of the model that ``train`` makes from these tables; trained once per session and then shared."""
    key = spark.sparkContext.applicationId, tables_dir, train.__name__, *settings.items()
    if key not in _TRAINED:
        out = run_dir(spark, train.__name__.replace("_", "-"))
        train(spark, tables_dir, out, **settings)
        _TRAINED[key] = out
    return _TRAINED[key]


def model_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score test rows with the selected model, save and load it again, score again, compare."""
    out, trained = output_dir or run_dir(spark, "model-roundtrip"), model_folder(spark, tables_dir, train_code_classifier, folds=0)
    model = selected_classifier(spark, trained)
    md.save_classifier(spark, model, f"{out}/copy")
    again = md.load_classifier(spark, f"{out}/copy", "model")
    test = spark.read.parquet(f"{trained}/samples").where("split = 'test'").select("sample_id", "code")
    before = model.score(test).withColumnRenamed("probs", "first").drop("predicted")
    return again.score(before).select("sample_id", F.get("first", F.lit(1)).alias("score_before"),
                                      F.get("probs", F.lit(1)).alias("score_after"),
                                      (F.col("first") == F.col("probs")).alias("equal"))


def feature_importance(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top twenty features of the fitted forest by impurity importance."""
    out = output_dir or run_dir(spark, "feature-importance")
    forest = {"random_forest": md.ACADEMIC["random_forest"]}
    train_code_classifier(spark, tables_dir, out, folds=0, candidates=forest)
    top = selected_classifier(spark, out).importance()[:20]
    return spark.createDataFrame([(i + 1, name, share) for i, (name, share) in enumerate(top)],
                                 "rank int, feature string, importance double")


def _step_scores(score: Callable, steps: np.ndarray) -> np.ndarray:
    """Scores of ``steps`` (step x row x feature); rows that a step leaves as they were keep their score."""
    changed = np.ones(steps.shape[:2], bool)
    changed[1:] = (steps[1:] != steps[:-1]).any(2)
    scores = np.zeros(changed.shape)
    scores[changed] = score(steps[changed])
    last = np.maximum.accumulate(np.where(changed, np.arange(len(steps))[:, None], 0), 0)
    return np.take_along_axis(scores, last, 0)


def shapley_attribution(spark: SparkSession, tables_dir: str, output_dir: str | None = None, permutations: int = 10,
                        max_background: int = 200, seed: int = 42) -> DataFrame:
    """How much each feature moves each test row's vulnerable score away from the mean score of training rows.

    Features are replaced one after another, in random orders, by those of
    ``max_background`` training rows at most; each order and its reverse are
    used, and every row meets every background row equally often.  The top
    twenty features by mean absolute attribution are written beside.
    """
    out, trained = output_dir or run_dir(spark, "shapley"), model_folder(spark, tables_dir, train_code_classifier, folds=0)
    model, samples = selected_classifier(spark, trained), spark.read.parquet(f"{trained}/samples")
    train = model.features.add(samples.where("split = 'train'")).orderBy(F.xxhash64("sample_id"), "sample_id")
    background = np.array([r.numbers for r in train.select("numbers").limit(max_background).collect()])
    shared = spark.sparkContext.broadcast((model.kind, model.arrays, background))
    names = model.features.names

    def attribute(numbers: pd.Series) -> pd.Series:
        kind, arrays, others = shared.value
        out = []
        for own in numbers:
            rng, total = np.random.default_rng(seed), np.zeros(len(names))
            for _ in range(permutations // 2):
                order = rng.permutation(len(names))
                for way in (order, order[::-1]):
                    drawn = others[rng.permutation(len(others))[:20]]
                    steps = np.repeat(drawn[None], len(names) + 1, 0)  # step i has the first i features of the row
                    for i, f in enumerate(way):
                        steps[i + 1:, :, f] = own[f]
                    score = _step_scores(lambda x: learners.probabilities(kind, arrays, x)[:, 1], steps)
                    total[way] += np.diff(score.mean(1))
            # The drawn rows' mean score differs a little from the whole background's; spread the difference evenly.
            gap = learners.probabilities(kind, arrays, np.vstack([own, others]))[:, 1]
            share = total / (permutations // 2 * 2)
            out.append(share + (gap[0] - gap[1:].mean() - share.sum()) / len(names))
        return pd.Series(out, dtype=object)

    test = model.features.add(samples.where("split = 'test'")).select("sample_id", "numbers").repartition(
        spark.sparkContext.defaultParallelism)
    pairs = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"),
                         F.pandas_udf(attribute, "array<double>")("numbers").alias("attribution"))
    test.select("sample_id", F.explode(pairs).alias("a")).select("sample_id", "a.feature", "a.attribution") \
        .write.parquet(f"{out}/attributions")
    found = spark.read.parquet(f"{out}/attributions")
    (found.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_absolute"))
     .orderBy(F.desc("mean_absolute"), "feature").limit(20).write.parquet(f"{out}/top_features"))
    return found
