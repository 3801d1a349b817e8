"""Learners, saved classifiers and scan policies on small data made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cwelake.operators import learners, models
from cwelake.plans import model_scans as scans
from cwelake.plans.model_training import _step_scores

SMALL = {"forest": {"trees": 30, "depth": 8}, "boosting": {"rounds": 40, "depth": 3}, "kernel": {},
         "perceptron": {"layers": (32, 16), "epochs": 60}}


def test_a_stump_makes_the_best_cut():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, (60, 4)).astype(float)
    y = ((x[:, 2] > 4) ^ (rng.random(60) < .2)).astype(int)

    def impurity(left):
        return sum(part.sum() * (1 - part.mean() ** 2 - (1 - part.mean()) ** 2) / max(part.mean(), 1e-9)
                   if part.sum() else 0 for part in (y[left], y[~left]))

    cuts = [(f, c + .5) for f in range(4) for c in range(8) if 0 < (x[:, f] <= c).sum() < 60]
    best = min(cuts, key=lambda cut: impurity(x[:, cut[0]] <= cut[1]))
    model = learners.fit_forest(x, y, np.ones(60), 2, 0, trees=1, depth=1, features=4)
    assert (model["feature"][0], model["threshold"][0]) == best
    left = x[:, best[0]] <= best[1]
    assert learners.probabilities("forest", model, x)[left][0, 1] == pytest.approx(y[left].mean())


@pytest.mark.parametrize("classes, least", [(2, .85), (3, .7)])
@pytest.mark.parametrize("kind", SMALL)
def test_learners_predict_rows_they_have_not_seen(kind, classes, least):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 4))
    y = np.digitize(x[:, 0] + x[:, 1], [0] if classes == 2 else [-.7, .7])
    model = learners.FITS[kind](x[:600], y[:600], np.ones(600), classes, 1, **SMALL[kind])
    p = learners.probabilities(kind, model, x[600:])
    assert np.allclose(p.sum(1), 1) and p.shape == (300, classes)
    assert (p.argmax(1) == y[600:]).mean() >= least


def test_parts_of_a_model_score_like_the_whole():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(200, 3)), rng.integers(0, 3, 200)
    parts = [learners.fit_forest(x, y, np.ones(200), 3, seed, trees=n, depth=5) for seed, n in ((1, 4), (2, 6))]
    whole = learners.probabilities("forest", learners.merged("forest", parts), x)
    assert np.allclose(whole, .4 * learners.probabilities("forest", parts[0], x) + .6 * learners.probabilities("forest", parts[1], x))
    series = [learners.fit_boosting(x, y, np.ones(200), 3, 1, rounds=5, depth=2, only=k) for k in range(3)]
    together = learners.fit_boosting(x, y, np.ones(200), 3, 1, rounds=5, depth=2)
    assert np.allclose(learners.probabilities("boosting", learners.merged("boosting", series), x),
                       learners.probabilities("boosting", together, x))


def test_a_saved_classifier_scores_alone(spark, out_dir):
    rows = [(f"int f{i}() {{ strcpy(a, b); return {i}; }}", "VULNERABLE") for i in range(30)]
    rows += [(f"int g{i}() {{\n  return add({i}, 1);\n}}", "SAFE") for i in range(30)]
    train = spark.createDataFrame([*rows, (None, "SAFE"), ("", "SAFE")], "code string, label string")
    features = models.fit_features(train, "28", ngrams=(2, 4), max_terms=50)
    small = {"trees": ("forest", True, {"trees": 16, "depth": 4})}
    folds = models.fit_models(train, features, ["SAFE", "VULNERABLE"], small, f"{out_dir}/m", folds=3)
    assert folds.count() == 3 and folds.agg(F.min("f1")).first()[0] > .9
    model = models.load_classifier(spark, f"{out_dir}/m", "trees")
    found = {r.code: r for r in model.score(train).collect()}
    assert all(found[code].predicted == label for code, label in rows)
    models.save_classifier(spark, model, f"{out_dir}/copy")
    again = {r.code: r.probs for r in models.load_classifier(spark, f"{out_dir}/copy", "model").score(train).collect()}
    assert again == {code: r.probs for code, r in found.items()}
    text = "int f() { strcpy(a, b); }"
    weights = features.matrix([[0.0] * len(features.scale)], [text])[0, len(features.scale):]
    counts = np.array([sum(text.startswith(t, i) for i in range(len(text))) for t in features.idf])
    expected = counts * np.array(list(features.idf.values()))
    assert np.allclose(weights, expected / np.linalg.norm(expected), atol=1e-6)


CHUNK = "repo string, path string, chunk_index int, line_start int, line_end int, code string, p double, q double, cwe string"


def chunks(spark, *rows):
    return spark.createDataFrame([("r", "f", i, 1, 2, *row) for i, row in enumerate(rows)], CHUNK)


def test_thresholds_of_named_findings(spark):
    scored = chunks(spark, ("x", .7, .5, "CWE-89"), ("x", .69999, .9, "CWE-89"), ("x", .9, .51, "CWE-79"))
    found = scans.named_findings(scored, .7, "C", name_above=.5).orderBy("chunk_index").collect()
    assert [(r.chunk_index, r.cwe_id, r.severity) for r in found] == [(0, "CWE-Unknown", "LOW"), (2, "CWE-79", "HIGH")]


def test_confidences_are_averaged_where_the_weakness_is_named(spark):
    scored = chunks(spark, ("a", .7, .5, "CWE-89"), ("b", .9, .4, "CWE-89"), ("c", .69, .9, "CWE-89"))
    found = scans.averaged_findings(scored, .7, "C", .4).orderBy("chunk_index").collect()
    assert [(r.chunk_index, r.cwe_id, round(r.confidence, 6)) for r in found] == [(0, "CWE-89", .6), (1, "CWE-Unknown", .9)]


def test_types_and_bands_of_single_model_findings(spark):
    scored = chunks(spark, ("int f;", .7, 0.0, ""), ("int f;", .8, 0.0, ""), ("int f;", .9, 0.0, ""), ("int f;", .6, 0.0, ""))
    found = scans.typed_findings(scored, .7).orderBy("chunk_index").collect()
    assert [(r.severity, r.type) for r in found] == [(s, "Potential Vulnerability") for s in ("MEDIUM", "HIGH", "CRITICAL")]


def test_rules_come_before_the_model_and_after_skips(spark):
    scored = chunks(spark, ("skip", .99, 1.0, "CWE-89"), ("rule", .1, 1.0, "CWE-89"), ("model", .5, 1.0, "CWE-78"),
                    ("model", .49, 1.0, "CWE-78"))
    verdict = F.when(F.col("code") == "rule", F.struct(F.lit("CWE-22").alias("cwe_id"), F.lit("Path").alias("type"),
                                                       F.lit(.9).alias("confidence")))
    found = scans.rules_then_model(scored, F.when(F.col("code") == "skip", "tiny"), verdict, .5, "B")
    assert {(r.chunk_index, r.cwe_id, r.confidence, r.method) for r in found.collect()} == {
        (1, "CWE-22", .9, "rule"), (2, "CWE-78", .5, "model")}


def test_one_finding_per_file_and_cwe(spark):
    found = scans.named_findings(chunks(spark, *[("x", p, 1.0, "CWE-89") for p in (.6, .9, .9)]), .5, "A")
    assert [r.chunk_index for r in scans.one_per_file_and_cwe(found, best=True).collect()] == [1]
    assert [r.chunk_index for r in scans.one_per_file_and_cwe(found, best=False).collect()] == [0]


def test_bands_of_whole_file_findings(spark):
    scored = chunks(spark, *[("x", p, 1.0, "") for p in (.699, .7, .85, .95)])
    found = {r.confidence: (r.line, r.severity) for r in scans.file_findings(scored).collect()}
    assert found == {.7: (0, "MEDIUM"), .85: (0, "HIGH"), .95: (0, "CRITICAL")}


def test_training_fits_full_models_by_default():
    forest, boosting, mlp = (models.ACADEMIC[name][2] for name in ("random_forest", "gradient_boosting", "mlp"))
    assert (forest["trees"], forest["depth"]) == (500, 50)
    assert (boosting["rounds"], boosting["depth"], boosting["rate"]) == (300, 15, .05)
    assert mlp["layers"] == (512, 256, 128, 64)


def test_steps_that_change_nothing_are_not_scored_again():
    steps = np.array([[[0, 1], [2, 2]], [[0, 1], [3, 2]], [[5, 1], [3, 2]]], float)  # step x row x feature
    scored = []

    def score(x):
        scored.extend(x.tolist())
        return x.sum(1)

    assert _step_scores(score, steps).tolist() == [[1, 4], [1, 5], [6, 5]] and len(scored) == 4
