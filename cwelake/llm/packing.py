"""Packing tokenised documents into training sequences of a fixed length.

Documents keep their order.  Dynamic programming picks where each sequence
ends, preferring document ends, then sentence ends, and weighs every cut inside
a document against the padding it saves.
"""

from __future__ import annotations

import os
import string
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of ending a sequence inside a document, in tokens of padding.
SENTENCE_CUT, WORD_CUT = 24, 96
#: Cuts inside a sentence are considered at multiples of this many tokens.
WORD_CUT_STEP = 256
#: Sentence ends closer together than this count as one.
SENTENCE_STEP = 16
#: Texts whose new words are learnt together.
TEXTS = 64


class WordEncoder:
    """Token ids of texts, with the ids of words seen before kept in bounded memory.

    The tokenizer must treat words apart from each other, as those that drop
    white space do.  Blanks and line ends separate words here.
    """

    def __init__(self, path: str, separator: str = "<|startoftext|>", memory: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one thread for each task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator, self.memory, self.known = separator, memory, {}
        self.mark = self.tokenizer.token_to_id(separator)
        vocab = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word = np.zeros(len(self.ends_sentence), bool)
        for token, i in vocab.items():
            bare = token.removesuffix("</w>")
            self.ends_word[i] = bare != token
            self.ends_sentence[i] = bool(bare) and bare != token and set(bare) <= set(".!?")

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words. Letters and the ASCII signs after them are tokens apart, so each is learnt once."""
        plain, odd, parts = [], [], {}
        for w in words:
            stem = w.rstrip(string.punctuation)
            if w.isalpha() and w.islower():
                plain.append(w)
            elif stem.isalpha() and "<|" not in w and (stem != w or w.isascii()):
                parts[w] = stem.lower() if stem.isascii() else stem, w[len(stem):]
            else:
                odd.append(w)
        for w in {p for some in parts.values() for p in some}.difference(self.known, plain, odd):
            (plain if w.isalpha() and w.islower() else odd).append(w)
        for w in odd:
            if "<|" in w:
                self.known[w] = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32).tobytes()
        odd = [w for w in odd if "<|" not in w]
        odd += self._learn_groups(plain, " ", lambda ids: np.flatnonzero(self.ends_word[ids]) + 1, 0)
        self._learn_groups(odd, self.separator, lambda ids: np.flatnonzero(np.append(ids, self.mark) == self.mark), 1)
        for w, (stem, end) in parts.items():
            self.known[w] = self.known[stem] + self.known[end]

    def _learn_groups(self, words: list[str], joint: str, ends: Callable, skip: int) -> list[str]:
        """Encode many words at once; returns those of groups where ``ends`` doesn't find one end for each word."""
        groups = [words[i:i + 512] for i in range(0, len(words), 512)]
        unclear = []
        for group, tokens in zip(groups, self.tokenizer.encode_batch_fast([joint.join(g) for g in groups],
                                                                          add_special_tokens=False)):
            ids = np.array(tokens.ids, np.uint32)
            stop, raw = (ends(ids) * 4).tolist(), ids.tobytes()
            if len(stop) != len(group):
                unclear += group
                continue
            for w, a, b in zip(group, [0, *[x + 4 * skip for x in stop]], stop):
                self.known[w] = raw[a:b]
        return unclear

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text; the new words of all are learnt together."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > self.memory:
            self.known = {}
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))


def best_cuts(places: np.ndarray, costs: np.ndarray, capacity: int, last: bool) -> list[int]:
    """Positions that end sequences, at least total padding plus cut costs.

    ``places`` are the possible cuts in order, starting with 0, at most
    ``capacity`` apart.  The best start of a sequence ending at a place is the
    least of (cost so far + position) among the places within reach, kept in a
    queue whose values only rise.  Unless ``last``, what follows the final cut
    may be continued, so the cheapest cut within reach of the end is taken.
    """
    at, cost = places.tolist(), costs.tolist()
    best, back, queue = [0] * len(at), [0] * len(at), deque([(0, 0)])
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - capacity:
            queue.popleft()
        value, back[j] = queue[0]
        best[j] = value + capacity - at[j] + cost[j]
        value = best[j] + at[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    j = len(at) - 1
    if not last:
        reach = [i for i in range(len(at) - 1, -1, -1) if at[i] > at[-1] - capacity]
        j = min(reach, key=lambda i: (best[i], -i))
    cuts = []
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def binary_parts(length: int) -> list[int]:
    """``length`` as a sum of falling powers of two."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


def pack_stream(docs: Iterable[tuple[object, np.ndarray]], ends_sentence: np.ndarray, capacity: int = 4096,
                block: int = 1 << 19) -> Iterator[tuple]:
    """Pieces (key, start, length, ids, document length, sequence, offset) of documents in order.

    Works through blocks of about ``block`` tokens, carrying an unfinished
    sequence into the next.  What is left at the end is cut into powers of two,
    which need no padding.
    """
    held: list[tuple[object, int, int, np.ndarray]] = []
    size, sequence = 0, 0

    def flush(last: bool) -> Iterator[tuple]:
        nonlocal held, size, sequence
        ids = np.concatenate([h[3] for h in held])
        ends = np.cumsum([len(h[3]) for h in held])
        starts = ends - [len(h[3]) for h in held]
        stops = np.flatnonzero(ends_sentence[ids]) + 1
        stops = stops[np.diff(stops // SENTENCE_STEP, prepend=-1) > 0]
        cost = np.full(size + 1, -1, np.int32)
        cost[::WORD_CUT_STEP], cost[stops], cost[ends], cost[0] = WORD_CUT, SENTENCE_CUT, 0, 0
        places = np.flatnonzero(cost >= 0)
        cuts = best_cuts(places, cost[places], capacity, False)
        if last:
            done = cuts[-1] if cuts else 0
            cuts += (done + np.cumsum(binary_parts(size - done))).tolist()
        cuts = np.array(cuts, np.int64)
        done = int(cuts[-1]) if len(cuts) else 0
        bounds = np.unique(np.concatenate([[0], starts[starts < done], cuts]))
        doc_no = np.searchsorted(starts, bounds[:-1], "right") - 1
        seq_no = np.searchsorted(cuts, bounds[:-1], "right")
        seq_start = np.concatenate([[0], cuts])[seq_no]
        for a, b, d, s, s0 in zip(bounds[:-1].tolist(), bounds[1:].tolist(), doc_no.tolist(), seq_no.tolist(),
                                  seq_start.tolist()):
            key, start, total, _ = held[d]
            yield key, start + a - int(starts[d]), b - a, ids[a:b], total, sequence + s, a - s0
        sequence += len(cuts)
        rest = []
        for (key, start, total, own), a, b in zip(held, starts.tolist(), ends.tolist()):
            if b > done:
                skip = max(0, done - a)
                rest.append((key, start + skip, total, own[skip:]))
        held, size = rest, size - done

    for key, own in docs:
        held.append((key, 0, len(own), own))
        size += len(own)
        if size >= block:
            yield from flush(False)
    if size:
        yield from flush(True)


_ENCODERS: dict[str, WordEncoder] = {}


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    Rows: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``
    and, with ``with_ids``, ``ids``.  A null or empty text is its end token
    alone; rows that repeat an id are separate documents; an empty table gives
    no rows; other columns are not read.

    Documents are range-partitioned by id and each task packs its range as one
    stream, so memory stays at one block of tokens (or one document, if longer)
    and only text is shuffled.  The file at ``tokenizer_path`` must be readable
    where tasks run.
    """
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + (", ids array<int>" if with_ids else ""))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer_path) or _ENCODERS.setdefault(tokenizer_path, WordEncoder(tokenizer_path))
        first = TaskContext.get().partitionId() << 36

        def encoded():
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS):
                    keys, texts = (column.to_pylist() for column in batch.slice(at, TEXTS).columns)
                    for key, ids in zip(keys, encoder.encode_all(texts)):
                        yield key, np.append(ids, np.uint32(end_id))

        def table(rows: list[tuple]) -> pa.RecordBatch:
            key, start, length, ids, total, sequence, offset = zip(*rows)
            crc = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
            columns = [pa.array(c, pa.int64()) for c in (key, start, length, crc, total,
                                                         [first + s for s in sequence], offset)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                places = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(places, np.concatenate(ids).astype(np.int32)))
                names.append("ids")
            return pa.RecordBatch.from_arrays(columns, names)

        rows: list[tuple] = []
        for row in pack_stream(encoded(), encoder.ends_sentence, capacity):
            rows.append(row)
            if len(rows) == 4096:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(pack, schema)
