"""The chosen alert threshold against a search over all thresholds in plain Python."""

from collections import defaultdict
from fractions import Fraction

import pytest

from cwelake.plans import model_assessment
from cwelake.sources.tables import read_table


def test_threshold_has_the_best_f1_of_all(spark, sf_mid):
    rows = defaultdict(dict)
    for r in read_table(spark, sf_mid, "model_scores").select("model", "fold", "sample_id", "true_label", "score").collect():
        rows[r.model, r.fold >= 0][r.sample_id] = r.score, r.true_label != "SAFE"

    def counts(part, threshold):
        reported = [bad for score, bad in part if score >= threshold]
        return sum(reported), len(reported) - sum(reported), sum(bad for _, bad in part) - sum(reported)

    found = {(r.model, r.rule): r for r in model_assessment.choose_alert_threshold(spark, sf_mid).collect()}
    assert set(found) == {(m, rule) for m, cv in rows for rule in (["chosen"] if cv else ["fixed"])}
    for (model, rule), row in found.items():
        if rule == "chosen":
            part = list(rows[model, True].values())

            def f1(threshold):
                tp, fp, fn = counts(part, threshold)
                return Fraction(2 * tp, 2 * tp + fp + fn)

            assert row.threshold == max({score for score, _ in part}, key=lambda t: (f1(t), t))
        tp, fp, fn = counts(list(rows[model, False].values()), row.threshold)
        assert (row.reported, row.false_alarms, row.missed) == (tp + fp, fp, fn)
        assert row.f1 == pytest.approx(2 * tp / max(2 * tp + fp + fn, 1)) and row.recall == pytest.approx(tp / max(tp + fn, 1))
