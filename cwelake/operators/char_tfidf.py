"""TF-IDF weights of character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"(?U)[\s\x1c-\x1f]+"
#: Different terms whose sums a task holds before it passes them on.
HELD_TERMS = 500_000
#: Characters whose n-grams a task counts at a time.
HELD_CHARS = 1 << 22


def grams(sequences: Iterable[Sequence], lo: int, hi: int) -> Iterator:
    """All runs of ``lo`` to ``hi`` items of each sequence, cut only when they are read, so that they take no memory."""
    return chain.from_iterable([own[i:i + n] for i in range(len(own) - n + 1)] for own in sequences for n in range(lo, hi + 1))


class CharGrams:
    """All runs of ``lo`` to ``hi`` characters of each of a document's strings.

    They can be read one by one; ``gram_sums`` and ``GramFinder`` count those
    of many documents at once, which is much faster.  Where two strings meet
    there must be two spaces, and nowhere else.
    """

    def __init__(self, strings: list[str], lo: int, hi: int):
        self.strings, self.lo, self.hi = strings, lo, hi

    def __iter__(self) -> Iterator[str]:
        return grams(self.strings, self.lo, self.hi)


def _characters(docs: Sequence[CharGrams | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all documents in a row, and for each the numbers of its document and of its string."""
    texts = ["" if own is None else "".join(own.strings) for own in docs]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    doc = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    starts = doc[1:] != doc[:-1]
    starts |= (codes[1:] == 32) & (codes[:-1] == 32)
    return codes, doc, np.concatenate([[0], np.cumsum(starts)])[:len(codes)]


def gram_sums(docs: Sequence[CharGrams | None], lo: int, hi: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Different n-grams of ``docs``, in how many documents each is, and how often."""
    codes, doc, string = _characters(docs)
    found = np.zeros(0x110000, np.int64)
    found[codes] = 1
    alphabet = np.flatnonzero(found)
    found[alphabet] = np.arange(len(alphabet))
    letters, base, shift = found[codes], max(len(alphabet), 1), len(docs).bit_length()
    terms, df, total = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    # A key is a run's letters as digits.  Keys that grow too large become places in the list of different keys.
    keys, most, lists = letters, base, {}
    for n in range(1, min(hi, len(codes)) + 1):
        if n > 1:
            keys, most = keys[:-1] * base + letters[n - 1:], most * base
        if most * max(base, 1 << shift) >= 1 << 62:
            lists[n], keys = np.unique(keys, return_inverse=True)
            most = len(lists[n])
        if n < lo:
            continue
        whole = string[n - 1:] == string[:len(string) - n + 1]
        pairs = np.sort(keys[whole] << shift | doc[:len(keys)][whole])
        if not len(pairs):
            continue
        own = pairs >> shift
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        df.append(np.add.reduceat(np.concatenate([[True], pairs[1:] != pairs[:-1]]), first, dtype=np.int64))
        total.append(np.diff(first, append=len(pairs)))
        left, runs = own[first], np.empty((len(first), n), np.uint32)
        for i in range(n, 0, -1):
            left = lists[i][left] if i in lists else left
            left, runs[:, i - 1] = left // base, alphabet[left % base]
        text = runs.tobytes().decode("utf-32-le")
        terms += [text[i:i + n] for i in range(0, len(text), n)]
    return terms, np.concatenate(df), np.concatenate(total)


class GramFinder:
    """Counts the n-grams of documents that are in a vocabulary, which is held as a tree of letters."""

    def __init__(self, idf: dict[str, float]):
        nodes, edges, self.idf = {"": 0}, {}, np.array(list(idf.values()), float)
        self.alphabet = np.array(sorted({ord(letter) for term in idf for letter in term}), np.int64)
        letters, term_at = {chr(code): i for i, code in enumerate(self.alphabet.tolist())}, {}
        for place, term in enumerate(idf):
            for n, letter in enumerate(term):
                node = nodes.setdefault(term[:n + 1], len(nodes))
                edges[nodes[term[:n]] * len(letters) + letters[letter]] = node
            term_at[nodes[term]] = place
        self.edges = np.array(sorted(edges), np.int64)
        self.ends = np.array([edges[edge] for edge in self.edges.tolist()], np.int64)
        self.terms = np.array([term_at.get(node, -1) for node in range(len(nodes))], np.int64)

    def weigh(self, docs: Sequence[CharGrams | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents, places of their known terms in the vocabulary, and the weights; each document's have length 1."""
        if not len(self.edges):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        codes, doc, string = _characters(docs)
        letters = np.full(0x110000, -1, np.int64)
        letters[self.alphabet] = np.arange(len(self.alphabet))
        letters, at, n = letters[codes], np.arange(len(codes)), 0
        node, found = np.zeros(len(codes), np.int64), [np.empty(0, np.int64)]
        while len(at):
            inside = at + n < len(codes)
            at, node = at[inside], node[inside]
            inside = (letters[at + n] >= 0) & (string[at + n] == string[at])
            at, node = at[inside], node[inside]
            edge = node * len(self.alphabet) + letters[at + n]
            place = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            known = self.edges[place] == edge
            at, node, n = at[known], self.ends[place[known]], n + 1
            term = self.terms[node]
            found.append(doc[at[term >= 0]] * len(self.idf) + term[term >= 0])
        pairs, counts = np.unique(np.concatenate(found), return_counts=True)
        own, term = np.divmod(pairs, len(self.idf))
        weights = counts * self.idf[term]
        return own, term, weights / np.sqrt(np.bincount(own, weights ** 2, len(docs)))[own]


def _normal(text: Column | str) -> Column:
    return F.regexp_replace(F.lower(text), SPACE, " ")


def char_terms(text: Column | str, lo: int, hi: int) -> Column:
    """N-grams of the lower-cased text, white space runs read as one space."""
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else CharGrams([t], lo, hi) for t in texts], dtype=object)

    return F.pandas_udf(cut, "array<string>")(_normal(text))


def word_char_terms(text: Column | str, lo: int, hi: int) -> Column:
    """N-grams inside each lower-cased word with a space on both sides; ``hi`` is at most 3, the shortest such word."""
    if hi > 3:
        raise ValueError("words of one letter have no n-grams above 3")

    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else CharGrams([f" {w} " for w in t.split(" ") if w], lo, hi) for t in texts],
                         dtype=object)

    return F.pandas_udf(cut, "array<string>")(_normal(text))


def _per_document(docs: DataFrame, keys: list[str], text_col: str, terms, run, schema: str) -> DataFrame:
    """``keys`` and ``made``, the arrays of ``schema`` that ``run`` makes of each document's terms."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # As Spark takes it for nondeterministic, the function runs once and not for each of the arrays.
    made = F.pandas_udf(run, schema).asNondeterministic()(terms(F.col(text_col))).alias("made")
    return docs.select(*keys, text_col).repartition(tasks).select(*keys, made)


def _rows(made: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One row per item of the arrays ``names`` in ``made``."""
    return made.select(*keys, F.inline(F.arrays_zip(*[f"made.{name}" for name in names])))


def _parts(found: pd.Series) -> Iterator[slice]:
    """Neighbouring documents with about ``HELD_CHARS`` characters together."""
    sizes = np.cumsum([0 if own is None else sum(map(len, own.strings)) for own in found])
    ends = np.flatnonzero(np.diff(sizes // HELD_CHARS, append=-1)) + 1
    return (slice(a, b) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))


def vocabulary(docs: DataFrame, text_col: str, terms, min_df: int = 1, max_share: float = 1.0,
               max_terms: int = 5000) -> DataFrame:
    """``term, df, total, idf`` of the ``max_terms`` most frequent terms.

    ``terms`` maps the text column to an array of terms.  Terms in fewer than
    ``min_df`` documents or in more than ``max_share`` of them are left out.
    Tasks add up their documents' counts, so only sums are shuffled.
    """
    def add_up(found: pd.Series) -> pd.DataFrame:
        """Sums over neighbouring documents, put in the place of the last of them."""
        grams_of = next((own for own in found if isinstance(own, CharGrams)), None)
        if grams_of is not None:
            sums = [([], [], [])] * len(found)
            for part in _parts(found):
                sums[part.stop - 1] = gram_sums(found.iloc[part], grams_of.lo, grams_of.hi)
            return pd.DataFrame(sums, columns=["term", "df", "total"])
        df, total, sums = Counter(), Counter(), []
        for i, own in enumerate(found, 1):
            own = [] if own is None else list(own)
            total.update(own)
            df.update(set(own))
            if len(df) < HELD_TERMS and i < len(found):
                sums.append(([], [], []))
            else:
                sums.append((list(df), list(df.values()), [total[term] for term in df]))
                df, total = Counter(), Counter()
        return pd.DataFrame(sums, columns=["term", "df", "total"])

    sums = _rows(_per_document(docs, [], text_col, terms, add_up, "term array<string>, df array<long>, total array<long>"),
                 [], ["term", "df", "total"])
    rows = docs.agg(F.count(F.lit(1))).scalar()
    return (sums.groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total"))
            .where((F.col("df") >= min_df) & (F.col("df") <= max_share * rows))
            .orderBy(F.desc("total"), "term").limit(max_terms)
            .withColumn("idf", F.log((1 + rows) / (1 + F.col("df"))) + 1))


def weigh(terms: Iterable[str], place: dict[str, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the vocabulary of one document's known terms, and their weights, scaled to length 1."""
    counts = Counter(map(place.get, terms))
    counts.pop(None, None)
    at = np.fromiter(counts, np.int64, len(counts))
    weights = np.fromiter(counts.values(), float, len(counts)) * idf[at]
    return at, weights / (np.linalg.norm(weights) or 1.0)


def term_weights(docs: DataFrame, keys: list[str], text_col: str, terms, idf: dict[str, float], names: list,
                 kind: str = "string") -> DataFrame:
    """``keys`` and ``made``: arrays ``term`` and ``weight`` of each document's terms that are in ``idf``.

    ``names`` are the terms' names in the result, in the order of ``idf``, and of type ``kind``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        ({term: i for i, term in enumerate(idf)}, np.array(names, object), GramFinder(idf)))

    def weights(found: pd.Series) -> pd.DataFrame:
        place, names, finder = shared.value
        if any(isinstance(own, CharGrams) for own in found):
            weighed = []
            for part in _parts(found):
                doc, at, w = finder.weigh(found.iloc[part])
                cuts = np.searchsorted(doc, np.arange(1, part.stop - part.start))
                weighed += zip(np.split(at, cuts), np.split(w, cuts))
        else:
            weighed = [weigh([] if own is None else own, place, finder.idf) for own in found]
        return pd.DataFrame({"term": [names[at] for at, _ in weighed], "weight": [w for _, w in weighed]})

    return _per_document(docs, keys, text_col, terms, weights, f"term array<{kind}>, weight array<double>")


def tfidf(docs: DataFrame, id_cols: str | list[str], text_col: str, terms, min_df: int = 1, max_terms: int = 5000,
          max_share: float = 1.0) -> DataFrame:
    """``id_cols, term, weight`` of the most frequent terms; each document's weights have length 1."""
    id_cols = [id_cols] if isinstance(id_cols, str) else id_cols
    kept = vocabulary(docs, text_col, terms, min_df, max_share, max_terms).select("term", "idf").collect()  # ``max_terms``
    idf = {r.term: r.idf for r in kept}
    return _rows(term_weights(docs, id_cols, text_col, terms, idf, list(idf)), id_cols, ["term", "weight"])
