"""Rule packs measured on a few functions made up for the test."""

from cwelake.operators.rule_benchmark import PACKS, rule_pack_benchmark


def test_counts_per_pack_and_weakness(spark):
    copy, shell, plain = "void f(char *s) { strcpy(d, s); }", "os.system('rm ' + name)", "int g() { return 1; }"
    rows = [("a", copy, "CWE-787", True), ("a", copy, "CWE-787", True), ("b", copy, "SAFE", False), ("c", plain, "CWE-787", True),
            ("d", copy, "CWE-Unknown", True), ("e", shell, "CWE-78", True), ("f", plain, "SAFE", False), ("g", "", "CWE-502", True)]
    found = {(r.pack, r.cwe_id): tuple(r)[2:] for r in rule_pack_benchmark(
        spark.createDataFrame(rows, "sample_id string, code string, label string, vulnerable boolean")).collect()}
    assert set(found) == {(pack, cwe) for pack, cwes in PACKS.items() for cwe in [None, *cwes]}
    assert found["c_tags", "CWE-787"] == (1, 1, 1, .5, .5, .5)
    assert found["c_tags", None][:3] == (3, 1, 2)  # both copies and the shell call, one safe copy, two missed
    assert found["line_rules", "CWE-78"] == found["chunk_labels", "CWE-78"] == (1, 0, 0, 1.0, 1.0, 1.0)
    assert found["file_labels", "CWE-502"] == (0, 0, 1, 0.0, 0.0, 0.0)
    assert found["file_labels", "CWE-22"] == (0, 0, 0, 0.0, 0.0, 0.0)
