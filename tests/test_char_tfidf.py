"""Character n-gram weights on texts small enough to weigh by hand."""

import glob
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cwelake.operators import char_tfidf as ct
from cwelake.session import checkpoint_root


def test_terms(spark):
    row = spark.createDataFrame([("A \n\tb", "")], "t string, e string").select(
        ct.char_terms("t", 1, 2).alias("c"), ct.word_char_terms("t", 2, 3).alias("w"), ct.char_terms("e", 1, 3).alias("e"))
    assert tuple(row.first()) == (["a", " ", "b", "a ", " b"], [" a", "a ", " a ", " b", "b ", " b "], [])


def test_weights_of_repeated_rows(spark):
    docs = spark.createDataFrame([("1", "aab"), ("2", "b"), ("2", "b"), ("3", "")], "id string, text string")
    rows = sorted(tuple(r) for r in ct.tfidf(docs, "id", "text", lambda t: ct.char_terms(t, 1, 1)).collect())
    a, b = 2 * (math.log(5 / 2) + 1), math.log(5 / 4) + 1
    assert [r[:2] for r in rows] == [("1", "a"), ("1", "b"), ("2", "b"), ("2", "b")]
    assert [r[2] for r in rows] == pytest.approx([a / math.hypot(a, b), b / math.hypot(a, b), 1, 1])


def test_counts_of_single_documents_are_not_stored(spark):
    docs = spark.range(0, 400, 1, 4).select("id", F.lit("the same few words").alias("text"))
    before = set(glob.glob(checkpoint_root(spark) + "/cwelake-runs/*/*"))
    rows = ct.tfidf(docs, "id", "text", lambda t: ct.char_terms(t, 1, 2)).where("term = 'e'")
    assert rows.count() == 400
    assert set(glob.glob(checkpoint_root(spark) + "/cwelake-runs/*/*")) == before


@pytest.mark.parametrize("letters", ["ab", "ab \0\u00e9\U0001f600", "".join(map(chr, range(0x4E00, 0x8E00)))])
def test_counts_of_many_documents_equal_those_of_single_grams(letters):
    made_up = random.Random(1)
    texts = [made_up.choices(letters, k=made_up.randrange(200)) for _ in range(40)]
    docs = [None, *[ct.CharGrams([f" {word} " for word in "".join(text).split(" ") if word], 1, 5) for text in texts]]
    single = [Counter(own or []) for own in docs]
    total, df = sum(single, Counter()), Counter(term for own in single for term in own)
    terms, in_docs, times = ct.gram_sums(docs, 1, 5)
    assert dict(zip(terms, in_docs.tolist())) == df and dict(zip(terms, times.tolist())) == total
    idf = {term: 1.0 + i % 7 for i, term in enumerate(sorted(total)[::3])}
    names, found = list(idf), zip(*[part.tolist() for part in ct.GramFinder(idf).weigh(docs)])
    raw = [{term: n * idf[term] for term, n in own.items() if term in idf} for own in single]
    assert {(doc, names[at]): weight for doc, at, weight in found} == pytest.approx(
        {(i, term): weight / math.hypot(*own.values()) for i, own in enumerate(raw) for term, weight in own.items()})
