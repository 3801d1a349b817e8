"""Scoring texts with a byte-level language model: prediction by partial matching (PPM).

Counts of what follows every context of up to five bytes, over the whole
training corpus, form a trie.  A byte not seen after a long context escapes to
the next shorter one, which leaves out the symbols the longer one had.  Escapes
are estimated by method D: each kind of symbol gives half a count to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cwelake.llm.common import ascii_lower, written

#: Longest context in bytes; with its symbol it must fit into 64 bits.
ORDER = 5
#: Nodes of the trie, or scores of frequent grams if there are more nodes, that scoring tasks hold in memory.
MOST_NODES = 3_000_000
#: Nodes that one task holds while it scores the grams of a larger trie.
PART_NODES = 100_000
#: The most frequent words, whose counts scoring tasks hold in memory. Others are looked up by a join.
COMMON_WORDS = 1 << 17
#: Bytes handled at once, and the symbols before and after each text; neither occurs in normalised UTF-8.
WINDOW, START, END = 1 << 21, b"\n", b"\xff"
_BITS = 22


def normalised(text):
    """A-Z lower-cased, words joined by single spaces; null counts as empty."""
    one_space = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", " ")
    return F.trim(one_space)


def _symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each after a full start context, and where each begins."""
    data = np.frombuffer(b"".join(START * ORDER + t + END for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts]) + ORDER + 1
    return data, np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)


def _grams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first position, context and symbol in one number) for windows of ``data``."""
    for a in range(ORDER, len(data), WINDOW):
        part = data[a - ORDER:a + WINDOW].astype(np.uint64)
        gram = part[:-ORDER].copy()
        for i in range(1, ORDER + 1):
            gram = gram << np.uint64(8) | part[i:len(part) - ORDER + i]
        yield a, gram


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram, n`` over a binary column of normalised texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = _symbols(batch.column(0).to_pylist())
            for _, gram in _grams(data):
                gram, n = np.unique(gram[(gram & np.uint64(255)) != START[0]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])

    return texts.mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def trie_nodes(grams: DataFrame) -> DataFrame:
    """``size, gram, n``: counts of every context and symbol of 1 to ``ORDER`` + 1 bytes."""
    size = F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("size")
    mask = F.element_at(F.array(*[F.lit((1 << 8 * s) - 1) for s in range(1, ORDER + 2)]), F.col("size"))
    return written(grams.select(size, "gram", "n").groupBy("size", F.col("gram").bitwiseAND(mask).alias("gram"))
                   .agg(F.sum("n").alias("n")), "trie-nodes")


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows of ``counts`` with ``n`` from 1, 2, 4, 8... on, the first bound that leaves at most ``most``."""
    by_scale = dict(counts.groupBy(F.floor(F.log2("n")).cast("int").alias("s")).count().collect())
    least = 0
    while sum(n for s, n in by_scale.items() if s >= least) > most:
        least += 1
    return counts.filter(F.col("n") >= 2 ** least)


def gram_scores(nodes: DataFrame, grams: DataFrame) -> DataFrame:
    """``gram, n, value``: the log10 probability of each of ``grams`` given all ``nodes``.

    What a gram needs of the trie shares the last two bytes of its context,
    apart from the nodes of one and two bytes, which every task gets.
    """
    short = nodes.filter("size <= 2").toArrow()
    short = grams.sparkSession.sparkContext.broadcast([short[c].to_numpy() for c in ("size", "gram", "n")])
    parts = nodes.count() // PART_NODES + 1
    part = F.pmod(F.xxhash64(F.shiftrightunsigned("gram", 8).bitwiseAND(F.lit(0xFFFF))), F.lit(parts)).alias("part")

    def run(long: pa.Table, wanted: pa.Table) -> pa.Table:
        model = ByteModel(*[np.concatenate([s, long[c].to_numpy()]) for s, c in zip(short.value, ("size", "gram", "n"))])
        model.fill_levels()
        value = model.by_escapes(wanted["gram"].to_numpy().astype(np.uint64))
        return pa.table({"gram": wanted["gram"], "n": wanted["n"], "value": value})

    return written(nodes.filter("size > 2").select("size", "gram", "n", part).groupBy("part")
                   .cogroup(grams.select("gram", "n", part).groupBy("part"))
                   .applyInArrow(run, "gram long, n long, value double"), "gram-scores")


class ByteModel:
    """Log10 probabilities of bytes given the five before, from trie nodes."""

    def __init__(self, size: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.nodes = size.astype(np.int8), gram, n
        self.levels: list[tuple] = []

    def fill_levels(self) -> None:
        """Sort the nodes by length and sum up what follows each context; the nodes themselves are then let go."""
        (size, gram, n), self.nodes = self.nodes, None
        for k in range(1, ORDER + 2):
            at = size == k
            order = np.argsort(gram[at])
            key, count = gram[at][order].astype(np.uint64), n[at][order].astype(float)
            context, first = np.unique(key >> np.uint64(8), return_index=True)
            kinds = np.diff(first, append=len(key))
            total = np.add.reduceat(count, first) if len(key) else count
            inherited = np.zeros(len(context))
            if k > 1 and len(key):
                short_key, short_count = self.levels[-1][:2]
                shorter = key & np.uint64((1 << 8 * (k - 1)) - 1)
                inherited = np.add.reduceat(short_count[np.searchsorted(short_key, shorter)], first)
            self.levels.append((key, count, context, total, kinds, inherited))

    def prepare(self) -> None:
        """Build the lookup tables from the nodes; every worker process does it once."""
        self.fill_levels()
        self.fill_slots(self.levels[-1][0][np.argsort(self.levels[-1][1], kind="stable")])

    def fill_slots(self, longest: np.ndarray) -> None:
        """Keep the probabilities of full grams, given from rare to frequent, where they are found at once."""
        self.slot_key = np.full(1 << _BITS, np.iinfo(np.uint64).max)
        self.slot_value = np.zeros(1 << _BITS)
        slot = self._slot(longest)
        self.slot_key[slot] = longest  # of those that share a slot, the most frequent stays
        mine = np.flatnonzero(self.slot_key[slot] == longest)
        for part in np.split(mine, range(PART_NODES, len(mine), PART_NODES)):  # keeps what is made on the way small
            self.slot_value[slot[part]] = self.by_escapes(longest[part])

    @staticmethod
    def _slot(gram: np.ndarray) -> np.ndarray:
        return (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BITS)).astype(np.int64)

    def by_escapes(self, gram: np.ndarray) -> np.ndarray:
        """Walk from the longest context down until the symbol is found."""
        out = np.zeros(len(gram))
        on = np.arange(len(gram))
        mass, kinds_out = np.zeros(len(gram)), np.zeros(len(gram))
        for k in range(ORDER + 1, 0, -1):
            key, count, context, total, kinds, inherited = self.levels[k - 1]
            if not len(key) or not len(on):
                continue
            want = gram[on] & np.uint64((1 << 8 * k) - 1)
            i = np.minimum(np.searchsorted(key, want), len(key) - 1)
            j = np.minimum(np.searchsorted(context, want >> np.uint64(8)), len(context) - 1)
            hit, known = key[i] == want, context[j] == want >> np.uint64(8)
            fresh = kinds[j] - kinds_out[on]
            room = np.maximum(total[j] - mass[on], 1e-300)
            out[on[hit]] += np.log10((count[i[hit]] - 0.5) / room[hit])
            escape = ~hit & known & (fresh > 0)
            out[on[escape]] += np.log10(fresh[escape] * 0.5 / room[escape])
            mass[on[known]], kinds_out[on[known]] = inherited[j[known]], kinds[j[known]]
            on = on[~hit]
        out[on] -= np.log10(np.maximum(256 - kinds_out[on], 1))
        return out

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log10 probability of each text with its end, and the grams of each text that it leaves out as unknown."""
        if not self.levels:
            self.prepare()
        data, first = _symbols(texts)
        value, places, unknown = np.zeros(len(data)), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for a, gram in _grams(data):
            slot = self._slot(gram)
            part = self.slot_value[slot]
            miss = np.flatnonzero((self.slot_key[slot] != gram) & ((gram & np.uint64(255)) != START[0]))
            kinds, back = np.unique(gram[miss], return_inverse=True)
            part[miss] = self.by_escapes(kinds)[back]
            part[(gram & np.uint64(255)) == START[0]] = 0
            lost = np.flatnonzero(np.isnan(part))
            places.append(a + lost)
            unknown.append(gram[lost].astype(np.int64))
            part[lost] = 0
            value[a:a + len(part)] = part
        cuts = np.searchsorted(np.concatenate(places), first[1:])
        return np.add.reduceat(value, first), np.split(np.concatenate(unknown), cuts)


class FrequentGrams(ByteModel):
    """Known log10 probabilities of frequent grams; those of others are not a number."""

    def __init__(self, gram: np.ndarray, n: np.ndarray, value: np.ndarray):
        order = np.argsort(gram)
        self.gram, self.n, self.value = gram[order].astype(np.uint64), n[order], value[order]
        self.levels = []

    def prepare(self) -> None:
        self.levels = [()]
        self.fill_slots(self.gram[np.argsort(self.n, kind="stable")])

    def by_escapes(self, gram: np.ndarray) -> np.ndarray:
        if not len(self.gram):
            return np.full(len(gram), np.nan)
        i = np.minimum(np.searchsorted(self.gram, gram), len(self.gram) - 1)
        return np.where(self.gram[i] == gram, self.value[i], np.nan)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                most_nodes: int = MOST_NODES) -> DataFrame:
    """Score every text of ``docs`` with a model learnt from ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``score`` is the log10 probability of the normalised text under the byte
    model.  ``base_score`` is that of its words and its end under add-one
    smoothed word counts, for comparison.  A null or empty text is its end
    alone; rows that repeat an id are scored each for itself; without training
    texts every byte is equally likely.

    Counts cover all training texts.  Tasks hold the trie if it has at most
    ``most_nodes`` nodes.  The grams of a larger one are scored apart, by all
    its nodes; tasks hold the frequent ones and a join adds the others, as it
    does for words.  Scores are the same either way.
    """
    spark = docs.sparkSession
    lines = training.select(normalised(F.col(text_col)).alias("line"))
    words = lines.select(F.explode(F.split("line", " ")).alias("word")).filter("word <> ''")
    vocabulary = written(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    texts = training.count()
    n_words, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, distinct = n_words + texts, kinds + (texts > 0)
    floor = float(np.log10(train_tokens + distinct + 1))
    nodes, values = trie_nodes(count_grams(lines.select(F.col("line").cast("binary")))), None
    if nodes.count() > most_nodes:
        wanted = count_grams(docs.select(normalised(F.col(text_col)).cast("binary")))
        values = gram_scores(nodes, wanted)
        held = most_frequent(values, most_nodes).toArrow()
        model = FrequentGrams(*[held[c].to_numpy() for c in ("gram", "n", "value")])
    else:
        held = nodes.toArrow()
        model = ByteModel(*[held[c].to_numpy() for c in ("size", "gram", "n")])
    model = spark.sparkContext.broadcast(model)
    top = vocabulary.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    common = spark.sparkContext.broadcast(dict(zip(top["word"].to_pylist(),
                                                   np.log10(top["n"].to_numpy() + 1.0).tolist())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = batch.column(1).to_pylist()
                tokens, found, logs, rare = [], [], [], []
                for text in texts:
                    parts = text.split(" ") if text else []
                    values = list(map(known.get, parts))
                    rare.append([w for w, v in zip(parts, values) if v is None])
                    tokens.append(len(parts) + 1)
                    found.append(len(parts) - len(rare[-1]))
                    logs.append(sum(v for v in values if v is not None))
                score, unknown = model.value.score([t.encode() for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(tokens, pa.int64()), pa.array(found, pa.int64()),
                     pa.array(logs, pa.float64()), pa.array(score), pa.array(rare, pa.list_(pa.string())),
                     pa.array(unknown, pa.list_(pa.int64()))],
                    ["doc_id", "n_tokens", "n_found", "logs", "score", "rare", "unknown"])

    lines = docs.select(F.col(id_col).cast("long").alias("doc_id"), normalised(F.col(text_col)).alias("line"))
    scored = lines.mapInArrow(run, "doc_id long, n_tokens long, n_found long, logs double, score double, "
                                   "rare array<string>, unknown array<long>")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    looked_up = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word")
                 .agg(F.count(F.lit(1)).alias("times")).join(vocabulary, "word").groupBy("row")
                 .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    if values is not None:
        added = (scored.select("row", F.explode("unknown").alias("gram")).groupBy("row", "gram")
                 .agg(F.count(F.lit(1)).alias("times")).join(values, "gram").groupBy("row")
                 .agg(F.sum(F.col("times") * F.col("value")).alias("more_score")))
        scored = scored.join(added, "row", "left").withColumn("score", F.col("score") + F.coalesce("more_score", F.lit(0.0)))
    end_known, end_log = int(texts > 0), float(np.log10(texts + 1))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_found") + F.coalesce("more", F.lit(0)) + end_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end_log - F.col("n_tokens") * floor).alias("base_score"),
        "score")
