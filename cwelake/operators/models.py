"""Training, saving and applying classifiers of source code.

Spark computes the features, draws a bounded sample of the labelled training
rows, fits all candidates, folds and shares of forests side by side as tasks
of one job, and scores whole tables.  A fitted model is a folder of Parquet
tables; loading it needs nothing else.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cwelake.operators import code_features as cf
from cwelake.operators import learners, metrics
from cwelake.operators.char_tfidf import SPACE, CharGrams, GramFinder, char_terms, vocabulary

#: Most labelled rows that one model learns from; a larger training set is sampled evenly by hash.
MAX_ROWS = 20_000
#: Tasks that share the trees of one forest.
FOREST_PARTS = 8
FITS = "model string, kind string, fold int, part int, f1 double, arrays binary"

#: Candidates by name: learner, whether rare classes weigh more, and the learner's settings.
ACADEMIC = {
    "random_forest": ("forest", True, {"trees": 500, "depth": 50, "min_split": 10, "min_leaf": 4}),
    "gradient_boosting": ("boosting", False, {"rounds": 300, "rate": .05, "depth": 15, "min_split": 10}),
    "svm": ("kernel", True, {}),
    "mlp": ("perceptron", False, {"layers": (512, 256, 128, 64), "epochs": 100, "batch": 128}),
}
MINED = {
    "random_forest": ("forest", True, {"trees": 300, "depth": 30, "min_split": 5, "min_leaf": 2}),
    "gradient_boosting": ("boosting", False, {"rounds": 200, "rate": .1, "depth": 10, "min_split": 5}),
    "svm": ("kernel", True, {"ridge": .1}),
    "mlp": ("perceptron", False, {"layers": (256, 128, 64, 32), "epochs": 100, "batch": 32}),
}


@dataclass
class Features:
    """Model input from code: scaled feature columns and, if ``idf`` is given, character n-gram weights."""

    feature_set: str
    scale: list[tuple[str, float, float]]
    ngrams: tuple[int, int] = (2, 5)
    idf: dict[str, float] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [name for name, *_ in self.scale] + list(self.idf)

    def add(self, rows: DataFrame, code_col: str = "code") -> DataFrame:
        """``rows`` with ``numbers``, the scaled features, and ``text``, the code if n-grams are used (else null)."""
        columns = dict(cf.feature_columns(self.feature_set))
        scaled = [F.lit(0.0) if std == 0 else F.coalesce((columns[name].cast("double") - mean) / std, F.lit(0.0))
                  for name, mean, std in self.scale]
        text = F.regexp_replace(F.lower(F.col(code_col)), SPACE, " ") if self.idf else F.lit(None).cast("string")
        return cf.with_code(rows, code_col).select(*rows.columns, F.array(*scaled).alias("numbers"), text.alias("text"))

    def matrix(self, numbers, texts) -> np.ndarray:
        """One line per row: the numbers, then the n-gram weights scaled to length 1."""
        numbers = np.array([np.asarray(n) for n in numbers], np.float32).reshape(-1, len(self.scale))
        if not self.idf:
            return numbers.astype(float)
        weights = np.zeros((len(numbers), len(self.idf)), np.float32)
        row, at, own = GramFinder(self.idf).weigh([CharGrams([text or ""], *self.ngrams) for text in texts])
        weights[row, at] = own
        return np.hstack([numbers, weights])


def fit_features(train: DataFrame, feature_set: str = "34", ngrams: tuple[int, int] | None = None,
                 max_terms: int = 5000, code_col: str = "code") -> Features:
    """Means and deviations of the features and the n-gram vocabulary, from training rows only."""
    columns = cf.feature_columns(feature_set)
    row = cf.with_code(train, code_col).agg(*[f(c.cast("double")) for _, c in columns for f in (F.avg, F.stddev_pop)]).first()
    scale = [(name, row[2 * i] or 0.0, row[2 * i + 1] or 0.0) for i, (name, _) in enumerate(columns)]
    if ngrams is None:
        return Features(feature_set, scale)
    terms = vocabulary(train, code_col, lambda text: char_terms(text, *ngrams), min_df=2, max_share=.95,
                       max_terms=max_terms).orderBy("term").collect()
    return Features(feature_set, scale, ngrams, {t.term: t.idf for t in terms})


@dataclass
class Classifier:
    """A fitted model with its features and class labels."""

    features: Features
    labels: list[str]
    kind: str
    arrays: dict[str, np.ndarray]

    def score(self, rows: DataFrame, code_col: str = "code") -> DataFrame:
        """``rows`` with ``probs``, the probability of each label in order, and ``predicted``, the likeliest label."""
        model = rows.sparkSession.sparkContext.broadcast((self.features, self.kind, self.arrays))

        def predict(numbers: pd.Series, texts: pd.Series) -> pd.Series:
            features, kind, arrays = model.value
            parts = [learners.probabilities(kind, arrays, features.matrix(numbers[a:a + 1024], texts[a:a + 1024]))
                     for a in range(0, len(numbers), 1024)]
            return pd.Series([p for part in parts for p in part], dtype=object)

        scored = self.features.add(rows, code_col).withColumn("probs", F.pandas_udf(predict, "array<double>")("numbers", "text"))
        likeliest = F.array_position("probs", F.array_max("probs")).cast("int")
        return scored.drop("numbers", "text").withColumn(
            "predicted", F.element_at(F.array(*map(F.lit, self.labels)), likeliest))

    def importance(self) -> list[tuple[str, float]]:
        """Share of each feature in what the splits of a tree model gain, largest first."""
        gain = sum(a for name, a in self.arrays.items() if name.endswith("importance"))
        shares = zip(self.features.names, (gain / max(gain.sum(), 1e-12)).tolist())
        return sorted(shares, key=lambda item: (-item[1], item[0]))


def _packed(arrays: dict) -> bytes:
    out = io.BytesIO()
    np.savez_compressed(out, **arrays)
    return out.getvalue()


def fit_models(train: DataFrame, features: Features, labels: list[str], candidates: dict, path: str,
               folds: int = 0, max_rows: int = MAX_ROWS, seed: int = 42) -> DataFrame:
    """Fit ``candidates`` on ``train`` (code, label) and save them under ``path``; returns their fold scores.

    With ``folds``, each candidate is also fitted without each fold in turn and
    measured on it.  The result has ``model, fold, f1``.  At most about
    ``max_rows`` rows are used, chosen by a hash of their code.
    """
    spark = train.sparkSession
    total = train.count()
    if total > max_rows:
        train = train.where(F.pmod(F.xxhash64("code"), F.lit(1 << 20)) < int(max_rows / total * (1 << 20)))
    rows = features.add(train).select("numbers", "text", "label").toPandas()  # bounded by ``max_rows``
    order = np.random.default_rng(seed).permutation(len(rows))
    rows = rows.sort_values(["label", "text"] if features.idf else "label", kind="stable").iloc[order]
    y = rows["label"].map({label: i for i, label in enumerate(labels)}).to_numpy()
    fold = pd.Series(y).groupby(y).cumcount().to_numpy() % max(folds, 1)
    sample = spark.sparkContext.broadcast((features, rows["numbers"].tolist(), rows["text"].tolist(), y, fold))

    jobs = []
    for name, (kind, _, settings) in candidates.items():
        jobs += [(name, k, 0, {}) for k in range(folds)]
        if kind == "forest" and settings["trees"] >= FOREST_PARTS:
            share = np.diff(np.linspace(0, settings["trees"], FOREST_PARTS + 1).astype(int)).tolist()
            jobs += [(name, -1, i, {"trees": n}) for i, n in enumerate(share)]
        elif kind == "boosting" and len(labels) > 2:
            jobs += [(name, -1, k, {"only": k}) for k in range(len(labels))]
        else:
            jobs.append((name, -1, 0, {}))
    slow = {"boosting": 0, "perceptron": 1, "forest": 2, "kernel": 3}
    jobs.sort(key=lambda job: slow[candidates[job[0]][0]])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number in (i for batch in batches for i in batch["id"]):
            name, held, part, own = jobs[number]
            kind, balanced, settings = candidates[name]
            features, numbers, texts, y, fold = sample.value
            x, learns = features.matrix(numbers, texts), fold != held
            weights = len(y) / (len(labels) * np.bincount(y, minlength=len(labels))[y]) if balanced else np.ones(len(y))
            arrays = learners.FITS[kind](x[learns], y[learns], weights[learns], len(labels), seed + part, **settings | own)
            f1 = None
            if held >= 0:
                predicted = learners.probabilities(kind, arrays, x[~learns]).argmax(1)
                f1, arrays = learners.weighted_f1(y[~learns], predicted), {}
            yield pd.DataFrame({"model": [name], "kind": [kind], "fold": [held], "part": [part], "f1": [f1],
                                "arrays": [_packed(arrays)]})

    fits = spark.range(0, len(jobs), 1, len(jobs)).mapInPandas(
        fit, FITS)
    fits.write.parquet(f"{path}/fits")
    _save_about(spark, features, labels, path)
    return spark.read.parquet(f"{path}/fits").where("fold >= 0").select("model", "fold", "f1")


def _save_about(spark: SparkSession, features: Features, labels: list[str], path: str) -> None:
    about = {"labels": labels, "feature_set": features.feature_set, "ngrams": features.ngrams,
             "scale": features.scale, "idf": features.idf}
    spark.createDataFrame([(json.dumps(about),)], "about string").write.parquet(f"{path}/about")


def save_classifier(spark: SparkSession, model: Classifier, path: str, name: str = "model") -> None:
    """Save one fitted model under a new ``path``."""
    spark.createDataFrame([(name, model.kind, -1, 0, None, _packed(model.arrays))], FITS).write.parquet(f"{path}/fits")
    _save_about(spark, model.features, model.labels, path)


def load_classifier(spark: SparkSession, path: str, name: str) -> Classifier:
    """The model ``name`` saved under ``path``."""
    about = json.loads(spark.read.parquet(f"{path}/about").first()["about"])
    parts = spark.read.parquet(f"{path}/fits").where((F.col("model") == name) & (F.col("fold") == -1)) \
        .select("kind", "part", "arrays").orderBy("part").collect()  # one fitted model
    arrays = [dict(np.load(io.BytesIO(p.arrays))) for p in parts]
    features = Features(about["feature_set"], [tuple(s) for s in about["scale"]], tuple(about["ngrams"]), about["idf"])
    return Classifier(features, about["labels"], parts[0].kind, learners.merged(parts[0].kind, arrays))


def test_scores(classifiers: dict[str, Classifier], test: DataFrame, path: str) -> DataFrame:
    """Scores of every classifier on ``test`` (code, label), written under ``path`` in the layout of saved scores."""
    test = test.withColumn("sample_id", F.monotonically_increasing_id())
    for name, model in classifiers.items():
        safe = model.labels.index("SAFE") + 1 if "SAFE" in model.labels else None
        shares = F.map_from_arrays(F.array(*map(F.lit, model.labels)), "probs")
        (model.score(test).select(
            F.lit(name).alias("model"), "sample_id", F.lit(-1).alias("fold"), F.col("label").alias("true_label"),
            F.col("predicted").alias("predicted_label"), shares.alias("class_probs"),
            (1 - F.element_at("probs", safe) if safe else F.lit(1.0)).alias("score"))
         .write.mode("append").parquet(f"{path}/scores"))
    return test.sparkSession.read.parquet(f"{path}/scores")


def assessment(scores: DataFrame) -> DataFrame:
    """``model, rows, accuracy, weighted_f1, binary_auc, multiclass_auc`` of saved test scores."""
    by_label = scores.groupBy("model", "true_label", "predicted_label").agg(F.count("*").alias("n"))
    seen = by_label.select("model", F.explode(F.array("true_label", "predicted_label")).alias("label")).distinct()
    per = by_label.join(seen, "model").groupBy("model", "label").agg(
        *[F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in (
            ("hit", (F.col("true_label") == F.col("label")) & (F.col("predicted_label") == F.col("label"))),
            ("true", F.col("true_label") == F.col("label")), ("said", F.col("predicted_label") == F.col("label")))])
    totals = per.groupBy("model").agg(
        F.sum("true").alias("rows"), (F.sum("hit") / F.sum("true")).alias("accuracy"),
        (F.sum(F.col("true") * 2 * F.col("hit") / (F.col("true") + F.col("said"))) / F.sum("true")).alias("weighted_f1"))
    return totals.join(metrics.roc_auc(scores), "model")
