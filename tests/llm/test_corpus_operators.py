"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cwelake.llm import (exact_dedup, language_model, mixing, near_dedup, packing, page_text, personal_data, queries,
                         sharding, toxicity, vector_search)

SCHEMA = "doc_id long, text string, source string, keep_id string, shard string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra") for b in ("do", "fi", "gu", "ha", "je", "po", "s")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated and very long texts, and columns named like those the operators make."""
    rows = [(1, "Same TEXT", "a", "x", "y"), (2, "same text", "b", None, None), (3, None, None, None, None),
            (4, "", "a", None, None), (5, "É same", "a", None, None), (6, "é same", "a", None, None),
            (7, prose(7, 30000), "b", None, None), (8, prose(8, 300), "c", None, None),
            (9, prose(8, 300) + " last", "c", None, None), (10, "one two", "c", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, *cols):
    return {r[0]: tuple(r[1:]) if len(cols) > 1 else r[1] for r in df.select("doc_id", *cols).collect()}


def test_exact_copies(docs):
    found = by_id(exact_dedup.exact_copies(docs, keep="largest"), "keep_id", "group_size", "kept")
    assert found[1] == (2, 2, False) and found[2] == (2, 2, True)
    assert found[3] == (4, 2, False) and found[5] == (5, 1, True) and found[6] == (6, 1, True)
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0
    sha = by_id(exact_dedup.exact_copies(docs), "text_sha256")
    assert sha[1] == hashlib.sha256(b"same text").hexdigest()


def test_exact_copies_tell_colliding_hashes_apart(docs):
    weak = exact_dedup.exact_copies(docs, content_hash=lambda sha: F.substring(sha, 1, 1) < "8")
    assert by_id(weak, "keep_id", "group_size") == by_id(exact_dedup.exact_copies(docs), "keep_id", "group_size")


def test_dropping_copies_keeps_columns(docs):
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 5, 6, 7, 8, 9, 10]


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    assert found == {"a": 200.0, "b": pytest.approx(2950 / 3), None: pytest.approx(5900 / 3)}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 90), rng.choice(["a", "b", "b", "b", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, (3, 1, 2), 1.5, 2)
    per = mix.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("t"))
    assert all(abs(r.taken - r.t) <= 3 for r in per.collect())
    assert {r.copies for r in mix.collect()} <= {0, 1, 2} and mix.count() == 600
    again = mixing.mix_sources(docs.repartition(7), (3, 1, 2), 1.5, 2)
    assert by_id(mix, "copies") == by_id(again, "copies")
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4000).select(*[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 8, 9)]).collect()
    assert {r.s1 for r in keys} == {0} and {r.s8 for r in keys} == set(range(8))
    moved = [r for r in keys if r.s8 != r.s9]
    assert {r.s9 for r in moved} == {8} and 350 < len(moved) < 550


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 50 or None, i) for i in range(200)], "key long, other long")
    slots = {}
    for r in sharding.assign_shards(rows, "key", 3).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 200


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (900, 6)).tolist() + [[1] * 6] * 400  # many ties and equal vectors
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5000, None), (5001, [1, None, 1, 1, 1, 1]), (5002, [1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_k(table, F.col("vec_id") % 100 == 0, 4).orderBy("query_id", "rank").collect()
    v = np.array(vectors)
    expected = []
    for q in range(0, 1300, 100):
        best = sorted((-int(v[i] @ v[q]), i) for i in range(1300) if i != q)[:4]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_words_are_tokenised_once_for_all_signs_after_them():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, sent = encoder.tokenizer, []

    class Recorder:
        def encode(self, text, **how):
            return whole.encode(text, **how)

        def encode_batch_fast(self, texts, **how):
            sent.extend(texts)
            return whole.encode_batch_fast(texts, **how)

    encoder.tokenizer = Recorder()
    # Words made up for the test.
    texts = ["señal señal, señal!! señal***", "Word word?! WORD... it's its' Élan, ÉLAN!", "ΑΣ, ΑΣ a<| a1% x_y_ İz. -- ", ""]
    for text, ids in zip(texts, encoder.encode_all(texts)):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert " ".join(sent).count("señal") == " ".join(sent).lower().count("word") == 1


def test_packing_puts_every_token_in_one_place(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, with_ids=True).orderBy("doc_id", "start").collect()
    whole, filled = {}, {}
    for p in pieces:
        assert p.start == len(whole.setdefault(p.doc_id, [])) and p.length == len(p.ids)
        whole[p.doc_id] += p.ids
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    tokenizer = Tokenizer.from_file(path)
    for row in docs.collect():
        assert whole[row.doc_id] == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_best_cuts_equal_exhaustive_search():
    rng = random.Random(1)
    for _ in range(30):
        places = np.cumsum([0] + [rng.randint(1, 5) for _ in range(9)])
        costs = np.array([0] + [rng.randint(0, 4) for _ in range(9)])
        best = min(sum(8 - (b - a) + costs[places.tolist().index(b)] for a, b in zip([0, *cut], cut))
                   for mask in range(256) for cut in [[int(places[i + 1]) for i in range(8) if mask >> i & 1]
                                                      + [int(places[-1])]]
                   if all(b - a <= 8 for a, b in zip([0, *cut], cut)))
        mine = packing.best_cuts(places, costs, 8, True)
        assert sum(8 - (b - a) + costs[places.tolist().index(b)] for a, b in zip([0, *mine], mine)) == best


def test_byte_model_is_a_distribution(docs, spark):
    grams = language_model.count_grams(spark.createDataFrame([(b"abab",), (b"abc",), (b"",)], "t binary"))
    nodes = language_model.trie_nodes(grams).toPandas()
    model = language_model.ByteModel(*[nodes[c].to_numpy() for c in ("size", "gram", "n")])
    model.prepare()
    for context in (b"\n\n\nab", b"zzzzz", b"\n\n\n\n\n", b"zzzza"):
        codes = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)], np.uint64)
        assert (10 ** model.by_escapes(codes)).sum() == pytest.approx(1)


def test_text_scores(docs):
    scores = by_id(language_model.score_texts(docs, docs.filter("doc_id < 9")), "n_tokens", "n_known", "base_score",
                   "score")
    assert scores[3] == scores[4] and scores[3][:2] == (1, 1)
    assert scores[10][:2] == (3, 1) and all(s[3] < 0 for s in scores.values())
    untrained = by_id(language_model.score_texts(docs, docs.limit(0)), "score")
    assert untrained[4] == pytest.approx(-np.log10(256))


def test_text_scores_do_not_depend_on_what_tasks_hold(docs, monkeypatch):
    monkeypatch.setattr(language_model, "PART_NODES", 500)
    whole, parted = (by_id(language_model.score_texts(docs, docs.filter("doc_id < 9"), most_nodes=most), "score")
                     for most in (10 ** 6, 300))
    assert parted == pytest.approx(whole)


def test_byte_model_beats_word_counts_on_held_out_texts(spark, data_root):
    held = queries.text_scores(spark, os.path.join(data_root, "sf0.1")).filter("held_out")
    model, words = held.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > words


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, prose(i, 40) + (" vile words" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    docs, labels = table.drop("toxic"), table.select("doc_id", "toxic").filter("doc_id < 500")
    scores = by_id(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)), "toxicity")
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(500, 800))
    assert scores[900] == scores[901] < 0.7
    assert set(by_id(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.limit(0))), "toxicity")
               .values()) == {0.5}


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    body = "".join(f"<p>Part {i} of the &eacute;tude, <b>long</b>\n enough.</p>" for i in range(3))
    html = (f"<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class=ad>Buy.</div><article>"
            f"<h1>Head</h1>{body}<p>Tail<br>end.</article><div id='comments'><p>I liked it very much.</p></div>"
            f"<form>Mail <input></form><script>var t='</p>';</script><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<nav>only</nav>")], "page_id long, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    parts = " ".join(f"Part {i} of the étude, long enough." for i in range(3))
    assert found == {1: f"Head {parts} Tail end.", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("before", [
    "<form><select>" + "<option>Country" * 300 + "</select></form>", "<nav>" + "<span>Item " * 300 + "</nav>",
    "<nav><table>" + "<tr><td>Row<td>Cell" * 150 + "</table></nav>", "<nav><dl>" + "<dt>Word<dd>Sense" * 150 + "</dl></nav>"])
def test_page_text_does_not_need_optional_end_tags(before):
    article = "The article says all that it has to say."
    html = f"<html><head><title>T</title><body>{before}<article><p>{article}</article>"
    assert page_text.main_text(html) == article
    deepest = page_text._Blocks()
    deepest.feed("<form><select>" + "<option>Country" * 300)
    assert len(deepest.open) == 4


def test_content_side_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(40):
        odds = [rng.uniform(-2, 2) for _ in range(7)]
        edges = [(i, j, rng.uniform(0, 1)) for i in range(7) for j in range(i) if rng.random() < 0.5]

        def cost(sides):
            return (sum(abs(o) for o, s in zip(odds, sides) if s != (o > 0))
                    + sum(w for a, b, w in edges if sides[a] != sides[b]))

        best = min(cost([bool(m >> i & 1) for i in range(7)]) for m in range(128))
        assert cost(page_text.content_side(odds, edges)) == pytest.approx(best)


def test_near_copies_equal_brute_force(spark):
    texts = {0: None, 1: "", 2: "a b", 3: "A B", 4: "a b c"}
    rng = random.Random(9)
    for base in range(12):
        words = prose(100 + base, 80).split()
        for copy in range(9):
            changed = [w if rng.random() > 0.03 * (copy % 4) else "x" + w for w in words]
            texts[len(texts)] = " ".join(changed)
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in texts}
    for _ in range(len(texts)):
        for i in texts:
            for j in range(i):
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in texts):
            break
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert by_id(near_dedup.near_copies(table), "component_id", "n_shingles") == {
        i: (root[i], len(sets[i])) for i in texts}
    assert near_dedup.near_copies(table.limit(0)).count() == 0


def test_edited_copies_meet_their_original(spark):
    """Each copy is near the original in the middle, but not near any other copy."""
    rng = random.Random(4)
    original = [f"w{rng.randrange(10 ** 6)}" for _ in range(400)]
    rows = []
    for i in range(401):
        words = list(original)
        for at in rng.sample(range(5, 395, 10), 8 if i != 200 else 0):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_personal_data_spans(spark):
    texts = {1: "Mail a.b@c.example.org, or x@y@z.com!", 2: "é 10.0.0.255 and 10.0.0.256", 3: None, 4: "",
             5: "card 4111 1111-1111 1111, not 4111111111111112", 6: "+1 (017) 555-7713 now",
             7: 'secret token = "0123456789abcdef0123456789abcdef01234567"', 8: "1 " * 20000}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = personal_data.find_personal_data(table)
    spans = by_id(found.select("doc_id", personal_data.span_list(
        personal_data.all_spans(found, personal_data.KINDS, added=True)).alias("s")), "s")
    assert spans == {1: "email:5:22,email:29:36", 2: "ip:2:12", 3: "", 4: "", 5: "card:5:24", 6: "phone:0:17",
                     7: "secret:16:56", 8: ""}


@pytest.mark.parametrize("start, end", [
    ('<div class="post-content share-enabled">', "</div>"), ('<div class="main search-results-off">', "</div>"),
    ('<div id="form-guide">', "</div>"), ("<article><header><h1>Headline words.</h1></header>", "</article>")])
def test_names_do_not_hide_an_article(start, end):
    page = f'<body><div class="main-nav">Menu</div>{start}<p>First sentence.</p>{end}<div class="comment-list">Nice!</div>'
    inside = [text for text, _, outside, *_ in page_text.page_blocks(page) if not outside]
    assert inside == (["Headline words."] if "h1" in start else []) + ["First sentence."]


def test_byte_model_keeps_no_second_copy_of_its_nodes():
    model = language_model.ByteModel(np.array([1, 1, 2]), np.array([97, 98, 97 << 8 | 98]), np.array([2, 1, 1]))
    model.prepare()
    assert model.nodes is None and model.score([b"ab"])[0][0] < 0


def test_parity_bits_differ_in_no_more_places_than_sets():
    rng = np.random.default_rng(1)
    for size in (0, 1, 50, 3000):
        shared, a, b = (np.unique(rng.integers(0, 1 << 48, n, dtype=np.uint64)) for n in (500, size, 20))
        odd = [near_dedup.parity(np.union1d(shared, own)).view(np.uint64) for own in (a, b)]
        assert np.bitwise_count(odd[0] ^ odd[1]).sum() <= len(np.setxor1d(a, b))
        assert np.bitwise_count(near_dedup.parity(a).view(np.uint64)).sum() % 2 == len(a) % 2


def test_rows_are_found_by_marked_ids(spark):
    ids = [0, 7, 8, 32767, 32768, (1 << 33) - 1, 1 << 33, (1 << 33) + 40000]
    rows = spark.createDataFrame([(i + d, "x") for i in ids for d in (0, 1)], "id long, shingles string").distinct()
    found = near_dedup._among(rows, spark.createDataFrame([(i,) for i in [*ids, 7]], "id long"))
    assert sorted(r.id for r in found.collect()) == ids
