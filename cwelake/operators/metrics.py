"""Model assessment over a table of predictions.

Input rows: ``(sample_id, model, fold, true_label, score, predicted_label,
class_probs)``, one per scored sample and model.  ``score`` is
P(vulnerable); a sample is positive when its true label is not ``SAFE``.
Every metric is an aggregation, so the per-row work runs in parallel and
only per-model (or per-model-and-score) counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cwelake.operators.ranking import cumulative_within

SAFE = "SAFE"


def test_rows(scores: DataFrame, fold: int = -1) -> DataFrame:
    """Rows of one fold with repeats of (model, sample_id) counted once."""
    return scores.where(F.col("fold") == fold).dropDuplicates(["model", "sample_id"])


def cv_rows(scores: DataFrame) -> DataFrame:
    """Cross-validation rows (folds 0..4), repeats of (model, sample_id) once."""
    return scores.where(F.col("fold").between(0, 4)).dropDuplicates(["model", "sample_id"])


def _div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def confusion_counts(rows: DataFrame, by=("model",), threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn per group for y = true_label != SAFE and prediction score >= threshold."""
    y = F.col("true_label") != SAFE
    p = F.col("score") >= threshold
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"))


def with_binary_metrics(c: DataFrame) -> DataFrame:
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    prec = _div(tp, tp + fp)
    rec = _div(tp, tp + fn)
    return (c.withColumn("accuracy", _div(tp + tn, n)).withColumn("precision", prec)
            .withColumn("recall", rec)
            .withColumn("f1", _div(2 * F.col("precision") * F.col("recall"),
                                   F.col("precision") + F.col("recall"))))


def binary_metrics(scores: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 per model on test rows."""
    m = with_binary_metrics(confusion_counts(test_rows(scores)))
    return m.select("model", "n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


def with_agreement(c: DataFrame) -> DataFrame:
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    po = (tp + tn) / n
    pe = ((tp + fn) / n) * ((tp + fp) / n) + ((tn + fp) / n) * ((tn + fn) / n)
    kappa = F.when(pe == 1, 0.0).otherwise((po - pe) / (1 - pe))
    root = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(root == 0, 0.0).otherwise((tp * tn - fp * fn) / root)
    return c.withColumn("kappa", kappa).withColumn("mcc", mcc)


def agreement_metrics(scores: DataFrame) -> DataFrame:
    """Cohen's kappa and Matthews correlation per model on test rows."""
    return with_agreement(confusion_counts(test_rows(scores))).select("model", "kappa", "mcc")


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Counts per (model, true, predicted) over the full grid of labels seen in test rows."""
    rows = test_rows(scores)
    counts = rows.groupBy("model", "true_label", "predicted_label").agg(F.count(F.lit(1)).alias("count"))
    labels = (rows.select(F.explode(F.array("true_label", "predicted_label")).alias("label"))
              .where(F.col("label").isNotNull()).distinct())
    models = rows.select("model").distinct()
    grid = (models.crossJoin(labels.withColumnRenamed("label", "true_label"))
            .crossJoin(labels.withColumnRenamed("label", "predicted_label")))
    return (grid.join(counts, ["model", "true_label", "predicted_label"], "left")
            .select("model", "true_label", "predicted_label",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages."""
    diag = confusion.where(F.col("true_label") == F.col("predicted_label")) \
        .select("model", F.col("true_label").alias("label"), F.col("count").alias("hit"))
    true_tot = confusion.groupBy("model", F.col("true_label").alias("label")).agg(F.sum("count").alias("support"))
    pred_tot = confusion.groupBy("model", F.col("predicted_label").alias("label")).agg(F.sum("count").alias("pred"))
    per = (diag.join(true_tot, ["model", "label"]).join(pred_tot, ["model", "label"])
           .withColumn("precision", _div(F.col("hit"), F.col("pred")))
           .withColumn("recall", _div(F.col("hit"), F.col("support")))
           .withColumn("f1", _div(2 * F.col("precision") * F.col("recall"),
                                  F.col("precision") + F.col("recall")))
           .select("model", "label", "precision", "recall", "f1", F.col("support").cast("long")))
    total = F.sum("support")
    avgs = per.groupBy("model").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _div(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        _div(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        _div(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
        total.cast("long").alias("support"))
    macro = avgs.select("model", F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = avgs.select("model", F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                           F.col("wr").alias("recall"), F.col("wf").alias("f1"), "support")
    return per.unionByName(macro).unionByName(weighted)


def score_counts(rows: DataFrame, by=("model",), score="score", positive=None) -> DataFrame:
    """Positive and negative counts per (group, distinct score)."""
    y = positive if positive is not None else (F.col("true_label") != SAFE)
    return rows.groupBy(*by, F.col(score).alias("t")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))


def _with_totals(counts: DataFrame, by) -> DataFrame:
    tot = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return counts.join(tot, list(by))


def roc_curve(scores: DataFrame) -> DataFrame:
    """(fpr, tpr) per distinct threshold, descending, plus the (0, 0) point at +inf (null)."""
    c = score_counts(test_rows(scores))
    cum = cumulative_within(c, ["model"], [F.desc("t")], ["pos", "neg"])
    cum = _with_totals(cum, ["model"])
    pts = cum.select("model", F.col("t").alias("threshold"),
                     _div(F.col("cum_neg"), F.col("N")).alias("fpr"),
                     _div(F.col("cum_pos"), F.col("P")).alias("tpr"))
    start = c.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(start)


def pr_curve(scores: DataFrame) -> DataFrame:
    """Precision and recall per distinct threshold (predict positive when score >= t)."""
    c = score_counts(test_rows(scores))
    cum = _with_totals(cumulative_within(c, ["model"], [F.desc("t")], ["pos", "neg"]), ["model"])
    return cum.select("model", F.col("t").alias("threshold"),
                      _div(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                      _div(F.col("cum_pos"), F.col("P")).alias("recall"))


def auc_from_counts(counts: DataFrame, by) -> DataFrame:
    """AUC per group from (t, pos, neg): P(pos > neg) + half of ties; null if a class is empty."""
    cum = cumulative_within(counts, list(by), [F.asc("t")], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    return (cum.groupBy(*by)
            .agg(F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("num"),
                 F.sum("pos").alias("P"), F.sum("neg").alias("N"))
            .select(*by, F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double"))
                    .otherwise(F.col("num") / (F.col("P").cast("double") * F.col("N"))).alias("auc")))


def roc_auc(scores: DataFrame) -> DataFrame:
    """Binary AUC per model and support-weighted one-vs-rest AUC over class probabilities."""
    rows = test_rows(scores)
    binary = auc_from_counts(score_counts(rows), ["model"]).withColumnRenamed("auc", "binary_auc")
    probs = rows.where(F.col("class_probs").isNotNull())
    labels = probs.select("model", F.col("true_label").alias("label")).distinct()
    per_label = (probs.join(labels, "model")
                 .select("model", "label",
                         F.coalesce(F.col("class_probs")[F.col("label")], F.lit(0.0)).alias("p"),
                         (F.col("true_label") == F.col("label")).alias("y")))
    c = per_label.groupBy("model", "label", F.col("p").alias("t")).agg(
        F.count_if("y").alias("pos"), F.count_if(~F.col("y")).alias("neg"))
    ovr = auc_from_counts(c, ["model", "label"])
    support = c.groupBy("model", "label").agg(F.sum("pos").alias("s"))
    multi = (ovr.join(support, ["model", "label"]).groupBy("model")
             .agg((F.sum(F.col("auc") * F.col("s")) / F.sum(F.when(F.col("auc").isNotNull(), F.col("s"))))
                  .alias("multiclass_auc")))
    return binary.join(multi, "model", "left").select("model", "binary_auc", "multiclass_auc")


def approx_roc_auc(scores: DataFrame, bins: int = 100000) -> DataFrame:
    """AUC from counts of scores in ``bins`` equal-width bins of [0, 1] (ties within a bin count half)."""
    rows = test_rows(scores)
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins)).cast("long")
    counts = rows.groupBy("model", b.alias("t")).agg(
        F.count_if(F.col("true_label") != SAFE).alias("pos"), F.count_if(F.col("true_label") == SAFE).alias("neg"))
    return auc_from_counts(counts, ["model"])


def cross_validate_scores(scores: DataFrame) -> DataFrame:
    """Mean and population std of fold F1 and accuracy per model."""
    per_fold = with_binary_metrics(confusion_counts(cv_rows(scores), by=("model", "fold")))
    return per_fold.groupBy("model").agg(
        F.countDistinct("fold").cast("int").alias("folds"),
        F.avg("f1").alias("f1_mean"), F.stddev_pop("f1").alias("f1_std"),
        F.avg("accuracy").alias("accuracy_mean"), F.stddev_pop("accuracy").alias("accuracy_std"))


def model_leaderboard(scores: DataFrame) -> DataFrame:
    """Seven test metrics per model, ranked by F1 (ties by model name)."""
    rows = test_rows(scores)
    m = with_agreement(with_binary_metrics(confusion_counts(rows)))
    auc = auc_from_counts(score_counts(rows), ["model"]).withColumnRenamed("auc", "roc_auc")
    w = Window.orderBy(F.desc("f1"), F.asc("model"))
    return (m.join(auc, "model", "left").withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "model", "accuracy", "precision", "recall", "f1", "roc_auc", "kappa", "mcc"))


# Risk cut points (CRITICAL at or above the first, HIGH at or above the second).
RISK_PRESETS = {"ci": (0.95, 0.85), "hybrid": (0.9, 0.8)}


def risk_band(score, upper: float, lower: float):
    return F.when(score >= upper, "CRITICAL").when(score >= lower, "HIGH").otherwise("MEDIUM")


def risk_bands(scores: DataFrame) -> DataFrame:
    """Risk band of each (sample, model) score under both cut-point presets."""
    rows = scores.dropDuplicates(["model", "sample_id"])
    presets = F.array(*[F.struct(F.lit(k).alias("preset"), risk_band(F.col("score"), u, lo).alias("risk"))
                        for k, (u, lo) in RISK_PRESETS.items()])
    return (rows.select("sample_id", "model", "score", F.explode(presets).alias("p"))
            .select("sample_id", "model", "p.preset", "score", "p.risk"))


def alert_thresholds(scores: DataFrame, fixed: float = 0.7) -> DataFrame:
    """Per model, the threshold with the best F1 in cross-validation beside a ``fixed`` one, both measured on test rows.

    Among equally good thresholds the highest is chosen.  F1 is compared as a
    decimal fraction, exact up to a billion rows.
    """
    cum = _with_totals(cumulative_within(score_counts(cv_rows(scores.where(F.col("score").isNotNull()))), ["model"], [F.desc("t")],
                                         ["pos", "neg"]), ["model"])
    whole = "decimal(18,0)"
    f1 = (2 * F.col("cum_pos")).cast(whole) / (F.col("cum_pos") + F.col("cum_neg") + F.col("P")).cast(whole)
    chosen = cum.groupBy("model").agg(F.max_by("t", F.struct(f1.alias("f1"), "t")).alias("threshold"))
    rules = (chosen.select("model", F.lit("chosen").alias("rule"), "threshold")
             .unionAll(scores.select("model").distinct().select("model", F.lit("fixed"), F.lit(fixed))))
    counts = score_counts(test_rows(scores))
    hit = F.col("t") >= F.col("threshold")
    counted = rules.join(counts, "model", "left").groupBy("model", "rule", "threshold").agg(*[
        F.coalesce(F.sum(F.when(side, F.col(n))), F.lit(0)).alias(name)
        for name, side, n in (("tp", hit, "pos"), ("fp", hit, "neg"), ("tn", ~hit, "neg"), ("fn", ~hit, "pos"))])
    return with_binary_metrics(counted.withColumn("n", F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))).select(
        "model", "rule", "threshold", (F.col("tp") + F.col("fp")).alias("reported"), F.col("fp").alias("false_alarms"),
        F.col("fn").alias("missed"), "precision", "recall", "f1")
