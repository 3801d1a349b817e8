"""Finding personal data by weak supervision, with built-in column functions only.

Fixed patterns give the certain spans.  Looser patterns give candidates, on
which several labelers vote.  Expectation-maximisation over the counts of vote
patterns estimates how reliable each labeler is, and a logistic classifier
trained on the resulting probabilities decides which candidates are added.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cwelake.llm.common import written

#: Kinds of certain spans, in output order.
KINDS = ("email", "ip", "card", "phone")
#: Kinds of candidates; the last has no certain spans.
CANDIDATE_KINDS = ("email", "phone", "secret")

# Stand-ins, one character each so that positions stay right: a dot between two label
# characters, and a single space or hyphen between two digits. With them every repeated
# part of a pattern is one character class, which Java matches without recursion.
_DOT, _GAP = "\x02", "\x01"
_EMAIL = (rf"(?:\G|(?<![A-Za-z0-9._%+{_DOT}-]))[A-Za-z0-9._%+{_DOT}-]++@"
          rf"[A-Za-z0-9-]++{_DOT}[A-Za-z0-9{_DOT}-]+")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = rf"[0-9][0-9{_GAP}]+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}"
             r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}){1,4}",
    "phone": r"(?<![0-9.+-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20-])[0-9]{3}[\x20-][0-9]{4}(?![0-9-])",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])",
}
_STRICT_SHAPE = {
    "email": r"(?i)[a-z]{2,}$",
    "phone": r"^(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$",
    "secret": r"^(.{32}|.{40}|.{64}|.{128})$",
}
#: Words that announce each kind, in the languages of the corpus.
_GAZETTEER = {
    "email": ["mail", "contact", "kontakt", "correo", "courriel", "write to"],
    "phone": ["phone", "tel", "call", "fax", "mobile", "handy", "llama", "appel"],
    "secret": ["token", "secret", "password", "passwd", "api_key", "apikey", "key", "credential"],
}
_LABELERS = ("shape", "gazetteer", "context", "variety")


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as structs (start, end, value, before, after), positions in code points.

    ``before`` and ``after`` hold up to 40 characters between a match and its neighbours.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.transform(found, lambda m, i: F.struct(m.alias("value"), F.get(gaps, i).alias("gap"),
                                                     F.left(F.get(gaps, i + 1), F.lit(40)).alias("after")))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"),
                        F.right(x["gap"], F.lit(40)).alias("before"), x["after"].alias("after"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def weighed(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + weighed(i)) % 10 == 0


def _small_parts(ip: Column) -> Column:
    def small(part: Column) -> Column:
        bare = F.ltrim(part, F.lit("0"))
        return F.when(F.length(bare) <= 3, F.coalesce(F.try_to_number(bare, F.lit("999")), F.lit(0)) <= 255).otherwise(False)
    return F.forall(F.split(ip, r"\."), small)


def _where(test: Column, spans: Column, keep: Callable[[Column], Column] | None = None) -> Column:
    """``spans`` that ``keep`` accepts; texts that fail the cheap ``test`` skip the search."""
    kept = F.filter(spans, keep) if keep else spans
    return F.when(test, kept).otherwise(F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string,after:string>>"))


def certain_spans(text: Column) -> dict[str, Column]:
    """Per kind, the spans that the fixed patterns and their checks accept."""
    has_at, has_digit = F.contains(text, F.lit("@")), text.rlike("[0-9]")
    dotted = F.regexp_replace(F.translate(text, _DOT, "\x03"), r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _DOT)
    joined = F.regexp_replace(F.translate(text, _GAP, "\x03"), r"(?<=[0-9])[\x20-](?=[0-9])", _GAP)

    def is_card(s: Column) -> Column:
        digits = _digits(s["value"])
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)

    return {
        "email": _where(has_at, located(dotted, _EMAIL)),
        "ip": _where(has_digit, located(text, _IP), lambda s: _small_parts(s["value"])),
        "card": _where(has_digit, located(joined, _CARD), is_card),
        "phone": _where(F.contains(text, F.lit("+")), located(text, _PHONE),
                        lambda s: F.length(_digits(s["value"])).between(9, 15)),
    }


def _votes(kind: str, s: Column) -> list[Column]:
    """One vote per labeler: 1 for personal data, -1 against, 0 for no opinion."""
    near = F.lower(s["before"])
    named = F.lit(False)
    for word in _GAZETTEER[kind]:
        named = named | F.contains(near, F.lit(word))
    around = F.length(_digits(F.concat(F.right(s["before"], F.lit(20)), F.left(s["after"], F.lit(20)))))
    variety = F.size(F.array_distinct(F.split(F.lower(s["value"]), "")))
    return [F.when(s["value"].rlike(_STRICT_SHAPE[kind]), 1).otherwise(-1),
            F.when(named, 1).otherwise(0),
            F.when(around >= 8, -1).otherwise(1),
            F.when(variety >= 5, 1).otherwise(-1)]


def candidate_spans(text: Column, certain: list[Column]) -> Column:
    """Loose matches that touch no certain span, with the labelers' votes."""
    gates = {"email": text.rlike(r"[\[(]at[\])]"), "phone": text.rlike("[0-9]{3}[ -][0-9]{4}"),
             "secret": text.rlike("[0-9A-Fa-f]{32}")}
    taken = F.concat(*certain)

    def free(s: Column) -> Column:
        return ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))

    def judged(kind: str) -> Column:
        return F.transform(_where(gates[kind], located(text, _LOOSE[kind]), free), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            *[v.cast("int").alias(n) for n, v in zip(_LABELERS, _votes(kind, s))]))

    return F.concat(*[judged(kind) for kind in CANDIDATE_KINDS])


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 30) -> list[float]:
    """Probability of personal data per vote pattern, by expectation-maximisation.

    ``patterns`` holds (votes, count).  Each labeler's votes are taken as
    independent given the truth; the start is the balance of votes, which also
    fixes which class is which.
    """
    belief = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    for _ in range(rounds):
        share, given = [], []
        for side in (0, 1):
            weight = [n * (b if side else 1 - b) for (_, n), b in zip(patterns, belief)]
            share.append(sum(weight) + 1)
            given.append([{v: (sum(w for (votes, _), w in zip(patterns, weight) if votes[k] == v) + 1)
                           / (sum(weight) + 3) for v in (-1, 0, 1)} for k in range(len(_LABELERS))])
        belief = []
        for votes, _ in patterns:
            odds = math.log(share[1] / share[0]) + sum(math.log(given[1][k][v] / given[0][k][v])
                                                       for k, v in enumerate(votes))
            belief.append(1 / (1 + math.exp(-max(-30, min(30, odds)))))
    return belief


def train_classifier(patterns: list[tuple[tuple[int, ...], int]], belief: list[float], steps: int = 300) -> list[float]:
    """Logistic weights (bias first) for the votes, fitted to the estimated probabilities."""
    total = sum(n for _, n in patterns) or 1
    weights = [0.0] + [0.5] * len(_LABELERS)
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for (votes, n), b in zip(patterns, belief):
            miss = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, (1, *votes))))) - b
            for i, x in enumerate((1, *votes)):
                slope[i] += miss * x * n / total
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data per document: ``doc_id``, one array per kind of certain spans, and ``added``.

    A null or empty text has no spans.  Rows that repeat an id are searched
    each for itself, and an empty table gives no rows.  Each text is read once
    and never leaves its task; only the counts of vote patterns, at most a few
    hundred, reach the driver for training.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"))
    slim = slim.select("doc_id", "_text", *[c.alias(k) for k, c in certain_spans(F.col("_text")).items()])
    slim = slim.withColumn("candidates", candidate_spans(F.col("_text"), [F.col(k) for k in KINDS])).drop("_text")
    bare = [F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in KINDS]
    spans = written(slim.select("doc_id", *bare, "candidates"), "personal-data")

    counts = (spans.select(F.explode("candidates").alias("c")).select("c.*")
              .groupBy("kind", *_LABELERS).count().collect())
    tests = []
    for kind in CANDIDATE_KINDS:
        patterns = sorted((tuple(r[n] for n in _LABELERS), r["count"]) for r in counts if r["kind"] == kind)
        weights = train_classifier(patterns, estimate_reliability(patterns))
        tests.append((kind, weights))

    def accepted(c: Column) -> Column:
        verdict = F.lit(False)
        for kind, (bias, *weights) in tests:
            score = sum((c[n] * w for n, w in zip(_LABELERS, weights)), F.lit(bias))
            verdict = verdict | (c["kind"] == kind) & (score > 0)
        return verdict

    return spans.select("doc_id", *KINDS, F.filter("candidates", accepted).alias("added"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` joined by commas, kinds in output order, then by start."""
    order = F.array(*[F.lit(k) for k in dict.fromkeys([*KINDS, *CANDIDATE_KINDS])])
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("no"),
                                                               s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_spans(found: DataFrame, kinds: tuple[str, ...], added: bool) -> Column:
    """Spans of ``kinds`` in rows of ``find_personal_data`` as one array of (kind, start, end)."""
    def labelled(kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                           s["end"].alias("end")))

    arrays = [labelled(k) for k in kinds]
    if added:
        arrays.append(F.transform(found["added"], lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                     s["end"].alias("end"))))
    return F.concat(*arrays)
