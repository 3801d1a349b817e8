"""Packing by length patterns: every id in one place, and few sequences. Texts are made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from cwelake.llm import pattern_packing
from cwelake.llm.queries import tokenizer_file


@pytest.mark.parametrize("lengths, most", [
    (lambda rng: rng.integers(1, 101, 5000), 1.01), (lambda rng: np.minimum(rng.lognormal(3, .9, 5000).astype(int) + 1, 100), 1.005),
    (lambda rng: np.full(99, 100), 1), (lambda rng: np.full(30, 7), 1.5), (lambda rng: np.zeros(0, int), 1)])
def test_plan_holds_every_document_in_few_sequences(lengths, most):
    counts = np.bincount(lengths(np.random.default_rng(1)), minlength=101)
    plan = pattern_packing.plan_sequences(counts)
    held = np.zeros(101, int)
    for pattern, times in plan:
        assert sum(pattern) <= 100 and times > 0
        np.add.at(held, list(pattern), times)
    assert held.tolist() == counts.tolist()
    assert sum(times for _, times in plan) <= most * -(-(counts @ np.arange(101)) // 100)


def test_sequences_hold_each_document_once_and_whole(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["ba", "Kedo,", "li.", "\n\n", "É", "123"]) for _ in range(rng.randint(0, 90)))
             for i in range(300)}
    texts |= {300: None, 301: "", 302: "long " * 700, None: "no id"}
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in texts.items()], "doc_id long, text string, length string, at int")
    rows = pattern_packing.pack_by_patterns(docs.repartition(5), tokenizer_file(), capacity=128, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length <= 128
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in texts.items():
        ids, own = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], sorted(pieces[i])
        assert [x for *_, part in own for x in part] == ids
        assert [(n, start) for n, start, _ in own] == [(n, 128 * n) for n in range(len(own))]
        assert all(len(part) == 128 for *_, part in own[:-1])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 128 + 1
    assert pattern_packing.pack_by_patterns(docs.limit(0), tokenizer_file()).count() == 0
