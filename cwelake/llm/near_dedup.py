"""Near-duplicate documents by SetSketch registers, completed by an exact search.

A document's sketch holds, for each of 64 parts of the hash range, how small
the smallest shingle hash is, on an exponential scale.  Similar documents agree
in many registers, so they meet in a bucket of some band of registers; the
similarity of such a pair is estimated by likelihood and then verified.  That
links most copies.  What sketches miss is found exactly: sets that are similar
enough share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cwelake.llm.common import ascii_lower, written

#: One document in so many is looked at to learn which shingles are frequent, and how many of them tasks hold.
SAMPLE, FREQUENT = 16, 1 << 18
#: Shingles that more documents than this share elect leaders before all pairs are compared.
CROWD = 16
#: Leaders are elected again as long as at least this part of the documents that try one are linked to it.
WORTHWHILE = 0.25
#: Documents of one shingle that a task compares others with.
SLICE = 1000

#: Registers of a sketch, the base of their scale, and how many make a band.
REGISTERS, BASE, BAND = 64, 1.05, 4
#: Bits of a shingle's hash that are kept.
HASH_BITS = 48
#: 64-bit numbers in a set's parity bits.
PARITY = 4

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(text):
    """64-bit hashes of the words of a text, A-Z lower-cased, in order."""
    words = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", -1)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` successive words; a shorter text is one shingle."""
    n = min(width, len(words))
    if not n:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mixed(total * _MIX[2] + words[i:i + len(total)])
    return np.unique(total >> np.uint64(64 - HASH_BITS))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set: per part of the hash range, the exponent of its smallest hash, 0 if it has none."""
    part = np.uint64(1 << HASH_BITS - 6)
    starts = np.arange(REGISTERS, dtype=np.uint64) * part
    least = np.append(shingles, np.uint64(1 << HASH_BITS))[np.searchsorted(shingles, starts)] - starts
    share = (least.astype(float) + 1) / float(part)
    return np.where(share > 1, 0, np.minimum(1 - np.log(np.minimum(share, 1)) / np.log(BASE), 255)).astype(np.uint8)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Bits that say of how many of a set's shingles each is the own one: set if the number is odd.

    Of two sets, at least as many shingles are in only one as parity bits differ.
    """
    odd = np.bincount((shingles % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def likely_similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which two sketches of sets of sizes n and m are likeliest, in steps of 0.05."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n / (n + m))[:, None]
    j = np.minimum(np.arange(0, 1.01, .05), np.minimum(u / (1 - u), (1 - u) / u) - 1e-9)

    def exceeds(x):
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more, less = exceeds(u - (1 - u) * j), exceeds(1 - u - u * j)
    fit = (above * np.log(more) + below * np.log(less)
           + (a.shape[1] - above - below) * np.log(np.clip(1 - more - less, 1e-9, 1)))
    return j[np.arange(len(j)), fit.argmax(1)]


def _sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    lists = batch.column(1)
    words = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return [shingle_set(words[a:b], width) for a, b in zip(at[:-1], at[1:])]


def frequent_shingles(words: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample share, sorted, and in how many they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, n = np.unique(np.concatenate(_sets(batch, width)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(n)], ["shingle", "n"])

    some = words.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    top = (some.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).filter("n > 2")
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow())
    shingle = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], top["n"].to_numpy()[order]


def shingled(words: DataFrame, width: int) -> DataFrame:
    """Per document: ``doc_id, n_shingles, print`` (128 bits that identify the set), ``sketch``, ``parity`` and ``shingles``.

    Shingles are in one order for all documents: frequent ones last, others by
    their hash.  Any such order gives the same near copies; this one is fast.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_shingles(words, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = frequent.value
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                sets = _sets(batch, width)
                prints = [_mixed(s).sum().tobytes() + _mixed(s ^ _MIX[0]).sum().tobytes() for s in sets]
                sketches = [registers(s).tobytes() for s in sets]
                odd = np.concatenate([parity(s) for s in sets])
                places = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                flat = np.concatenate(sets)
                if len(known):
                    i = np.minimum(np.searchsorted(known, flat), len(known) - 1)
                    n = np.where(known[i] == flat, often[i], 0)
                    for doc in np.unique(np.searchsorted(places, np.flatnonzero(n), "right") - 1):
                        part = slice(places[doc], places[doc + 1])
                        flat[part] = flat[part][np.argsort(n[part], kind="stable")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(places).astype(np.int64)), pa.array(prints, pa.binary()),
                     pa.array(sketches, pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, len(odd) + 1, PARITY, dtype=np.int32), odd),
                     pa.ListArray.from_arrays(places, flat.view(np.int64))],
                    ["doc_id", "n_shingles", "print", "sketch", "parity", "shingles"])

    return words.mapInArrow(run, "doc_id long, n_shingles long, print binary, sketch binary, parity array<long>, "
                            "shingles array<long>")


def components(links: DataFrame) -> DataFrame:
    """``id, root``: the smallest id reachable over ``links`` (a, b), for every id that has a link.

    Every round merges each id into its smallest neighbour and rewrites the
    links between what remains, which at least halves the ids that have links.
    """
    roots = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("p")), "component-parents")
        roots = parent.toDF("id", "root") if roots is None else (
            roots.join(parent, F.col("root") == F.col("a"), "left").select("id", F.coalesce("p", "root").alias("root")))
        roots = written(roots, "component-roots")
        side = parent.select(F.col("a").alias("b"), F.col("p").alias("q"))
        links = written(links.join(parent, "a").join(side, "b").filter("p <> q")
                        .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct(),
                        "component-links")
        if links.isEmpty():
            return roots


def _with_roots(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return members.withColumn("root", F.col("id"))
    return members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))


def sketch_pairs(sketches: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: documents of ``sketches`` (id, n_shingles, sketch) with the first of a bucket, if likely similar.

    Pairs count as likely from 0.15 below ``threshold`` on, three deviations of the estimate.
    """
    starts = range(1, REGISTERS + 1, BAND)
    band = F.posexplode(F.array(*[F.substring("sketch", i, BAND) for i in starts])).alias("band", "value")
    rows = sketches.select("id", band)
    buckets = rows.groupBy("band", "value").agg(F.min("id").alias("lead"), F.max("id").alias("last")).filter("lead <> last")
    pairs = rows.join(buckets, ["band", "value"]).filter("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b"))

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        first, second = (np.frombuffer(b"".join(map(bytes, x)), np.uint8).reshape(-1, REGISTERS) for x in (a, b))
        return pd.Series(likely_similarity(first, second, n.to_numpy(), m.to_numpy()))

    return (pairs.distinct().join(sketches.toDF("a", "n", "first"), "a").join(sketches.toDF("b", "m", "second"), "b")
            .filter(similarity("first", "second", "n", "m") >= threshold - .15).select("a", "b"))


def leader_pairs(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``a, b``: each document of a crowded shingle with the leader that most of its shingles elect.

    Leaders are documents without links whose rare shingles most others share,
    as those of an original are that was copied and edited many times.
    """
    crowded = members.filter(F.col("docs") > CROWD)
    weight = crowded.groupBy("id").agg((F.sum("docs") / F.first("rare")).alias("weight"))
    state = _with_roots(crowded.join(weight, "id"), roots)
    lead = F.struct((F.col("root") == F.col("id")).alias("free"), "weight", "id", "root")
    leaders = (state.groupBy("shingle").agg(F.max(lead).alias("lead"), F.min("root").alias("x"), F.max("root").alias("y"))
               .filter("x <> y").select("shingle", F.col("lead.id").alias("lead"), F.col("lead.root").alias("lead_root")))
    return (state.join(leaders, "shingle").filter("root <> lead_root").groupBy("id", "lead")
            .agg(F.count(F.lit(1)).alias("n")).groupBy("id").agg(F.max_by("lead", F.struct("n", "lead")).alias("lead"))
            .select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")))


def all_pairs(members: DataFrame, parities: DataFrame, roots: DataFrame | None, percent: int) -> DataFrame:
    """``a, b``: every pair of different components that can be similar enough.

    Documents of a shingle's largest component are not paired with each other,
    so a large group that is linked already costs little.  The other side of a
    frequent shingle is cut into slices, which go to different tasks.  Shingles
    that both documents have, but not both among their rare ones, all lie
    beyond the rare ones of one of the two; that bounds what they can share.
    So do the parity bits that differ, already where documents meet: documents
    that have much in common, but not enough, are not listed once per shingle.
    """
    state = _with_roots(members, roots)
    sizes = state.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed = (sizes.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("largest"),
                                          F.sum("n").alias("all"), F.count(F.lit(1)).alias("roots"))
             .filter("roots > 1").select("shingle", "largest", F.ceil(F.col("all") / SLICE).cast("int").alias("slices")))
    rows = written(state.join(mixed, "shingle").join(parities, "id").select(
        "shingle", "id", "root", "n_shingles", "rare", "largest", "slices", "parity"), "near-copies-mixed", compression="zstd")
    left = rows.filter("root <> largest").select(
        "shingle", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("id").alias("a"),
        F.col("root").alias("root_a"), F.col("n_shingles").alias("n"), F.col("rare").alias("p"),
        F.col("parity").alias("odd_a"))
    right = rows.select("shingle", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int").alias("slice"),
                        F.col("id").alias("b"), F.col("root").alias("root_b"), F.col("n_shingles").alias("m"),
                        F.col("rare").alias("q"), F.col("parity").alias("odd_b"),
                        (F.col("root") == F.col("largest")).alias("in_largest"))
    near = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    differing = sum(F.bit_count(F.get("odd_a", F.lit(i)).bitwiseXOR(F.get("odd_b", F.lit(i)))) for i in range(PARITY))
    near &= (F.col("n") + F.col("m")) * (100 - percent) >= differing * (100 + percent)
    rest = F.greatest(F.col("n") - F.col("p"), F.col("m") - F.col("q"))
    return (left.join(right, ["shingle", "slice"]).filter((F.col("root_a") != F.col("root_b")) & near)
            .filter("in_largest or a < b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                    (F.col("n") + F.col("m")).alias("both"), rest.alias("rest"))
            .groupBy("a", "b", "both", "rest").agg(F.count(F.lit(1)).alias("shared"))
            .filter((F.col("shared") + F.col("rest")) * (100 + percent) >= F.col("both") * percent).select("a", "b"))


def _among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``ids``, told by one bit for each id, so that wide rows are not shuffled for it."""
    place = F.col("id") + 1
    marks = F.broadcast(ids.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bucket", F.bitmap_bucket_number(place)).join(marks, "bucket")
            .filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))


def near_copies(docs: DataFrame, threshold: float = 0.75, width: int = 5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles reaches ``threshold``; ``component_id`` is the
    smallest id that links lead to, and that document is kept.  Texts without
    words are linked with nothing; rows that repeat an id share one verdict.

    Documents with the same set are one from here on.  With all shingles in one
    order, two sets that are similar enough have a shingle in common among the
    first n - threshold * n + 1 of each, its rare ones.  Documents that share
    one are compared by their full sets, so no link is missed.  Before that,
    sketches link most copies, and shingles that many documents share elect
    leaders and link most of a large group to them, which spares comparing its
    members with each other.
    """
    words = docs.select(F.col(id_col).cast("long").alias("doc_id"), word_hashes(F.col(text_col)).alias("words"))
    all_docs = written(shingled(words, width).withColumn("id", F.monotonically_increasing_id()), "near-copies-sets",
                       compression="zstd")
    groups = written(all_docs.filter("n_shingles > 0").groupBy("print")
                     .agg(F.min("id").alias("id"), F.min("doc_id").alias("first_doc")), "near-copies-groups")
    percent = round(100 * threshold)
    rare = (F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1).cast("int")
    spread = (all_docs.filter("n_shingles > 0")
              .select("id", "n_shingles", rare.alias("rare"), F.slice("shingles", F.lit(1), rare).alias("first"))
              .join(groups.select("id"), "id", "left_semi")
              .select("id", "n_shingles", "rare", F.explode("first").alias("shingle")))
    docs_with_it = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    members = written(spread.withColumn("docs", docs_with_it).filter("docs > 1"), "near-copies-members")
    sets = all_docs.select("id", "shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("p", "q"))
        some = _among(sets, pairs.select(F.explode(F.array("a", "b")).alias("id")))
        return written(pairs.join(some.toDF("a", "p"), "a").join(some.toDF("b", "q"), "b")
                       .filter(both * 100 >= percent * (F.size("p") + F.size("q") - both)).select("a", "b"),
                       "near-copies-links")

    sketches = all_docs.join(groups.select("id"), "id", "left_semi").select("id", "n_shingles", "sketch")
    links, roots = linked(written(sketch_pairs(sketches, threshold), "near-copies-pairs")), None
    if links.isEmpty():
        links = None
    else:
        roots = components(links)
    while True:
        pairs = written(leader_pairs(members, roots), "near-copies-pairs")
        found = linked(pairs)
        n = found.count()
        if n:
            links = found if links is None else links.union(found)
            roots = components(links)
        if n <= WORTHWHILE * pairs.count():
            break
    found = linked(written(all_pairs(members, all_docs.select("id", "parity"), roots, percent), "near-copies-pairs"))
    if not found.isEmpty():
        roots = components(found if links is None else links.union(found))

    final = groups.select("print", F.col("first_doc").alias("component_id"))
    if roots is not None:
        named = roots.join(groups, "id")
        first = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
        final = groups.join(named.select("id", "root").join(first, "root"), "id", "left").select(
            "print", F.coalesce("component_id", "first_doc").alias("component_id"))
    return (all_docs.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("print")).alias("print"))
            .join(final, "print", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """``docs`` with one document left of each group of near copies."""
    gone = near_copies(docs, id_col=id_col, **how).filter(~F.col("kept")).select(F.col("doc_id").alias(id_col))
    return docs.join(gone.distinct(), id_col, "left_anti")
