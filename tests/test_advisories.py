"""Advisory parsers against straightforward Python implementations over the same files."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from cwelake.sources import advisories as adv
from cwelake.sources.tables import read_table
from tests.oracle_util import _norm


def _ts(s):
    if not isinstance(s, str) or not s:
        return None
    try:
        v = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(tables, name):
    return pq.read_table(os.path.join(tables, name + ".parquet")).to_pylist()


def _band(s):
    return "HIGH" if s >= 7 else "MEDIUM" if s >= 4 else "LOW"


def py_cve(tables):
    best, rejects = {}, []
    for r in _rows(tables, "cve_files"):
        try:
            j = json.loads(r["content"])
            assert isinstance(j, dict)
        except Exception:
            rejects.append(r["path"])
            continue
        meta = j.get("cveMetadata") or {}
        cid = meta.get("cveId") or r["path"].rsplit("/", 1)[-1][:-len(".json")]
        cna = (j.get("containers") or {}).get("cna") or {}
        descs = cna.get("descriptions") or []
        desc = (descs[0].get("value") or "") if descs else ""
        score, sev = 0.0, "UNKNOWN"
        for m in cna.get("metrics") or []:
            if m.get("cvssV3_1") is not None:
                score = m["cvssV3_1"].get("baseScore", 0.0)
                sev = (m["cvssV3_1"].get("baseSeverity") or "UNKNOWN").upper()
                break
            if m.get("cvssV3_0") is not None:
                score = m["cvssV3_0"].get("baseScore", 0.0)
                sev = (m["cvssV3_0"].get("baseSeverity") or "UNKNOWN").upper()
                break
            if m.get("cvssV2_0") is not None:
                score = m["cvssV2_0"].get("baseScore", 0.0)
                sev = _band(score)
                break
        cwes = [d["cweId"] for p in cna.get("problemTypes") or [] for d in p.get("descriptions") or []
                if d.get("cweId")]
        products = [(a.get("vendor") or "Unknown", a.get("product") or "Unknown",
                     [v.get("version") or "Unknown" for v in a.get("versions") or []])
                    for a in cna.get("affected") or []]
        refs = [x["url"] for x in cna.get("references") or [] if x.get("url") is not None]
        row = (cid, desc, float(score), sev, cwes, products, refs, _ts(meta.get("datePublished")),
               _ts(meta.get("dateUpdated")), r["path"])
        key = (r["modified_at"], r["path"])
        if cid not in best or key > best[cid][0]:
            best[cid] = (key, row)
    return [v[1] for v in best.values()], rejects


def py_nvd(tables):
    best = {}
    for r in _rows(tables, "nvd_pages"):
        try:
            j = json.loads(r["content"])
        except Exception:
            continue
        for pos, v in enumerate(j.get("vulnerabilities") or []):
            c = v.get("cve")
            if not c or not c.get("id"):
                continue
            en = [d.get("value") for d in c.get("descriptions") or [] if d.get("lang") == "en"]
            m = c.get("metrics") or {}
            score, sev, vec = 0.0, "UNKNOWN", None
            for k, v3 in (("cvssMetricV31", True), ("cvssMetricV30", True), ("cvssMetricV2", False)):
                if m.get(k):
                    d = m[k][0].get("cvssData") or {}
                    score = d.get("baseScore") if d.get("baseScore") is not None else 0.0
                    vec = d.get("vectorString")
                    sev = (d.get("baseSeverity") or "UNKNOWN") if v3 else _band(score)
                    break
            cwes = [d.get("value") for w in c.get("weaknesses") or [] for d in w.get("description") or []
                    if d.get("lang") == "en" and (d.get("value") or "").startswith("CWE-")]
            cpes = [x.get("criteria") for cf in c.get("configurations") or [] for n in cf.get("nodes") or []
                    for x in n.get("cpeMatch") or [] if x.get("vulnerable") and x.get("criteria")]
            refs = [x["url"] for x in c.get("references") or [] if x.get("url") is not None]
            row = (c["id"], en[0] if en else None, float(score), sev, vec, cwes, cpes, refs,
                   c.get("vulnStatus") or "Unknown", _ts(c.get("published")), _ts(c.get("lastModified")), "NVD")
            lm = _ts(c.get("lastModified"))
            key = (lm is not None, lm or dt.datetime.min, r["fetched_at"], r["page_file"], pos)
            if c["id"] not in best or key > best[c["id"]][0]:
                best[c["id"]] = (key, row)
    return [v[1] for v in best.values()]


def py_legacy(tables):
    out = []
    for r in _rows(tables, "legacy_cve_files"):
        try:
            j = json.loads(r["content"])
        except Exception:
            continue
        c = j.get("cve") or {}
        cwes = [d.get("value") for p in (c.get("problemtype") or {}).get("problemtype_data") or []
                for d in p.get("description") or [] if (d.get("value") or "").startswith("CWE-")]
        if not cwes:
            continue
        en = [d.get("value") for d in (c.get("description") or {}).get("description_data") or []
              if d.get("lang") == "en"]
        refs = [x["url"] for x in (c.get("references") or {}).get("reference_data") or [] if x.get("url") is not None]
        patch = [u for u in refs if "github.com" in u or "commit" in u or "patch" in u]
        out.append(((c.get("CVE_data_meta") or {}).get("ID"), cwes[0], cwes, en[0] if en and en[0] is not None else "",
                    refs, patch, r["path"]))
    return out


def _same(df, expected):
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    exp = sorted((_norm(tuple(r)) for r in expected), key=repr)
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        assert a == b, (a, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cve_records(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    parsed, rejects = adv.parse_cve_files(read_table(spark, tables, "cve_files"))
    exp, exp_rej = py_cve(tables)
    _same(adv.cve_records(parsed).select(*adv.CVE_COLUMNS), exp)
    assert sorted(r.path for r in rejects.collect()) == sorted(exp_rej)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nvd_records(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    items, _ = adv.parse_nvd_pages(read_table(spark, tables, "nvd_pages"))
    _same(adv.nvd_records(items).select(*adv.NVD_COLUMNS), py_nvd(tables))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_legacy_records(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    _same(adv.legacy_records(read_table(spark, tables, "legacy_cve_files")), py_legacy(tables))


def test_cvss_choice_edges(spark):
    # Made-up CVE records for the test: v2 before v3.1, no metrics, v4 only, broken JSON.
    docs = [
        ("cves/a/CVE-1.json", '{"cveMetadata": {"cveId": "CVE-1"}, "containers": {"cna": {"metrics": '
                              '[{"cvssV2_0": {"baseScore": 7.5}}, {"cvssV3_1": {"baseScore": 9.8, "baseSeverity": "CRITICAL"}}]}}}'),
        ("cves/a/CVE-2.json", '{"cveMetadata": {}, "containers": {"cna": {}}}'),
        ("cves/a/CVE-3.json", '{"cveMetadata": {"cveId": "CVE-3"}, "containers": {"cna": {"metrics": '
                              '[{"cvssV4_0": {"baseScore": 9.1}}]}}}'),
        ("cves/a/CVE-4.json", '{"cveMetadata": {"cveId": "CVE-4"'),
    ]
    df = spark.createDataFrame([(p, c, dt.datetime(2020, 1, 1)) for p, c in docs],
                               "path string, content string, modified_at timestamp")
    parsed, rejects = adv.parse_cve_files(df)
    got = {r.cve_id: (r.cvss_score, r.severity) for r in adv.cve_records(parsed).collect()}
    assert got == {"CVE-1": (7.5, "HIGH"), "CVE-2": (0.0, "UNKNOWN"), "CVE-3": (0.0, "UNKNOWN")}
    assert [r.path for r in rejects.collect()] == ["cves/a/CVE-4.json"]
