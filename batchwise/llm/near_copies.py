"""Join texts whose sets of word shingles overlap strongly (Jaccard similarity).

Each set is cut into parts by fixed ranges of the shingles' hashes. A shingle
that only one of two sets holds spoils one part, so sets that differ in few
shingles have whole parts in common if there are more parts than that. Sets
are joined on equal parts. Unlike texts that quote the same passages seldom
have such parts, even where they share many shingles. Parts are ordered from
rare to frequent, and only as many are joined as may be spoilt, and one more.
No pair is lost by this. Short sketches of the sets then rule out most unlike
pairs, so that only the texts of likely pairs are shuffled.

Equal sets are joined once. In a large group of near copies, each set is first
compared with one partner per round; sets that are thereby connected are not
compared with each other again, since only the groups are of interest.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.llm.components import connected_components
from batchwise.llm.shared import read, staged, text_slices
from batchwise.llm.shingles import mixed, shingle_sets

#: Shingles share this many counters; the crowded ones mark frequent shingles.
COUNTERS = 1 << 20
#: Sets are cut into equally many parts up to a size, the next of which is this much larger.
SIZE_STEP = Fraction(3, 2)
#: Below this similarity parts would be nearly as small as single shingles, which are joined instead.
LEAST_FOR_PARTS = Fraction(3, 4)
#: Bits of a set's sketch.
SKETCH_BITS = 1024
#: Groups with more sets than this are first linked through one partner each.
CROWD = 8
#: Parts whose shingles all have about this many more documents than usual are counted apart.
COMMON = 10_000


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """Whether each bit's number of shingles is odd, as 64-bit integers.

    Two sketches differ in at most as many bits as the sets differ in shingles.
    """
    odd = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """About how many documents hold the shingles of each counter, 0 if few do.

    All documents are counted. Every task reports only the counters that stand
    out from its mean, so the result stays small and has ``COUNTERS`` values
    at most, whatever the size of the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for _, texts in text_slices(batches):
            found = [_counter(s) for s in shingle_sets(texts, words)]
            if found:
                counts += np.bincount(np.concatenate(found), minlength=COUNTERS)
        usual = counts.mean()
        high = np.flatnonzero(counts > usual + 4 * np.sqrt(usual) + 2)
        extra = (counts[high] - usual).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(extra)], names=["counter", "n"])

    sums = docs.select("text").mapInArrow(run, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    out = np.zeros(COUNTERS, np.int64)
    found = sums.toPandas()
    out[found.counter.to_numpy(int)] = found.n.to_numpy(int)
    return out


def _parts(s: np.ndarray, often: np.ndarray, count: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``wanted`` of the ``count`` parts of a set, and how frequent each is.

    ``s`` has the sorted shingles and ``often`` their frequencies. A part is as
    frequent as its rarest shingle. Of equally frequent parts the largest come
    first, and empty ones come last of all.
    """
    place = ((s >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(place, prepend=np.uint64(count)))
    sums, places = np.add.reduceat(s, starts), place[starts]
    sizes, lowest = np.diff(starts, append=len(s)), np.minimum.reduceat(often, starts)
    if len(starts) < wanted:
        empty = np.setdiff1d(np.arange(count, dtype=np.uint64), places)
        none = np.zeros(len(empty), np.int64)
        sums, places = np.concatenate([sums, none.astype(np.uint64)]), np.concatenate([places, empty])
        sizes, lowest = np.concatenate([sizes, none]), np.concatenate([lowest, none + np.iinfo(np.int64).max])
    parts = mixed(sums + mixed(places + (np.uint64(count) << np.uint64(32))))
    first = np.lexsort((parts, -sizes, lowest))[:wanted]
    return parts[first], lowest[first]


def _prefix(s: np.ndarray, often: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """The parts by which a set meets all similar ones, and how frequent each is.

    Two sets are cut as the size of the larger one asks for. So a set is cut
    for its own size, and again if similar sets may belong to the next sizes.
    """
    up, down, n = similarity.numerator, similarity.denominator, len(s)
    if similarity < LEAST_FOR_PARTS:
        first = np.lexsort((s, often))[: n - -(-up * n // down) + 1]
        return s[first], often[first]
    largest = n * down // up
    found, size, below = [(s[:0], often[:0])], 1, 0
    while below < largest:
        if n <= size:
            most = (down - up) * 2 * size // (down + up)  # differing shingles of any two similar sets
            own = (down - up) * (n + min(size, largest)) // (down + up)
            if own:  # otherwise only equal sets are similar
                # Some parts are empty, so there are a few more than may be spoilt.
                found.append(_parts(s, often, most + most // 8 + 4, own + 1))
        below, size = size, int(size * SIZE_STEP) + 1
    parts, lowest = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(lowest, kind="stable")
    return parts[order], lowest[order]


def prefixes(docs: DataFrame, words: int, similarity: Fraction, frequent: np.ndarray) -> DataFrame:
    """One row per document: ``doc_id``, ``n`` (shingles), ``key`` (of the set),
    ``sketch`` and ``prefix``, the parts to join from rare to frequent, of which
    the first ``rare`` are not common."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    limit = COMMON

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for rows, texts in text_slices(batches):
            sizes, keys, rare, heads, sketches = [], [], [], [], []
            for s in shingle_sets(texts, words):
                n = len(s)
                sizes.append(n)
                keys.append(f"{n}:{int(s.sum()):x}:{int(np.bitwise_xor.reduce(s * (s | np.uint64(1)))) if n else 0:x}")
                parts, often = _prefix(s, common[_counter(s)], similarity)
                rare.append(int((often < limit).sum()))
                heads.append(parts.astype(np.int64))
                sketches.append(_sketch(s))
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, heads)]), pa.int32()), pa.array(np.concatenate(heads))
            )
            numbers = [pa.array(x, pa.int32()) for x in (sizes, rare)]
            columns = [rows.column("doc_id"), pa.array(keys), *numbers, lists, pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "n", "rare", "prefix", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, key string, n int, rare int, prefix array<bigint>, sketch array<bigint>"
    )


def _alike(similarity: Fraction) -> str:
    """Whether the sketches of x and y don't show that their sets differ too much."""
    up, down = similarity.numerator, similarity.denominator
    differing = " + ".join(f"bit_count(x_sketch[{i}] ^ y_sketch[{i}])" for i in range(SKETCH_BITS // 64))
    return f"{up + down}L * ({differing}) <= {down - up}L * (x_n + y_n)"


def _likely(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose sketches are alike."""
    one, two = (
        sets.select(F.col("doc_id").alias(i), F.col("n").alias(f"{s}_n"), F.col("sketch").alias(f"{s}_sketch"))
        for i, s in (("a", "x"), ("b", "y"))
    )
    return pairs.join(one, "a").join(two, "b").where(_alike(similarity)).select("a", "b")


def _similar(pairs: DataFrame, docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose full sets of shingles are similar enough."""
    pairs = staged(pairs, "likely-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = staged(docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi"), "candidate-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, one in text_slices([batch], "x"):
                two = rows.column("y").to_pylist()
                sets = zip(shingle_sets(one, words), shingle_sets(two, words))
                both = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
                enough = [n * similarity.denominator >= (m - n) * similarity.numerator for n, m in both]
                yield rows.select(["a", "b"]).filter(pa.array(enough))

    one = texts.select(F.col("id").alias("a"), F.col("text").alias("x"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    met = pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y")
    return met.mapInArrow(run, "a bigint, b bigint")


def _side(postings: DataFrame, side: str, *more: str) -> DataFrame:
    """Parts of one side of a join, with ``side`` before the names of their columns."""
    return postings.select("part", *(F.col(c).alias(f"{side}_{c}") for c in ("id", *more)))


def _shared_postings(heads: DataFrame) -> DataFrame:
    """The parts of prefixes that two or more sets hold, one row per set and part.

    ``sets`` is the number of sets that hold the part. Lists of common parts
    may hold a large share of all sets. They are counted before they are
    shuffled, and the counts joined back, so that Spark can split such a list
    over many tasks.
    """
    postings = heads.select(F.col("doc_id").alias("id"), "rare", F.posexplode("prefix").alias("at", "part"))
    sets = F.count(F.lit(1))
    short, long = (postings.where(c).select("id", "part") for c in ("at < rare", "at >= rare"))
    counted = short.withColumn("sets", sets.over(Window.partitionBy("part")))
    sizes = long.groupBy("part").agg(sets.alias("sets"))
    return counted.unionByName(long.join(sizes, "part")).where("sets > 1")


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """For each set in crowded lists, the one hub of a list with which it shares most."""
    crowded = postings.where(F.col("sets") > CROWD)
    # A set whose rarest parts are all common in its lists has the fewest
    # oddities, so it is nearest to most others there.
    usual = crowded.groupBy("id").agg(F.count(F.lit(1)).alias("usual"))
    hubs = crowded.join(usual, "id").groupBy("part").agg(F.max_by("id", F.struct("usual", -F.col("id"))).alias("id"))
    met = _side(crowded, "x").join(_side(hubs, "y"), "part").where("x_id <> y_id")
    pairs = met.groupBy("x_id", "y_id").agg(F.count(F.lit(1)).alias("shared"))
    return pairs.groupBy(F.col("x_id").alias("a")).agg(F.max_by("y_id", F.struct("shared", -F.col("y_id"))).alias("b"))


def _other_pairs(postings: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs of sets in different groups (``grp``) that share a part and have sketches that are alike.

    In each part's list the largest group is met by the others only, so its
    sets are not paired with each other. Sketches are compared where two sets
    meet: of many texts just below the limit, only likely pairs leave the join.
    """
    groups = postings.groupBy("part", "grp").count()
    main = groups.groupBy("part").agg(
        F.max_by("grp", F.struct("count", "grp")).alias("main"), F.count(F.lit(1)).alias("groups")
    )
    several = postings.join(main.where("groups > 1"), "part").withColumn("in_main", F.col("grp") == F.col("main"))
    several = several.join(sets.select(F.col("doc_id").alias("id"), "n", "sketch"), "id")
    columns = ("grp", "n", "sketch")
    met = _side(several.where("not in_main"), "x", *columns).join(_side(several, "y", *columns, "in_main"), "part")
    # Outside the main group two sets meet twice, of which one meeting counts.
    met = met.where(f"x_grp <> y_grp and (y_in_main or x_id < y_id) and {_alike(similarity)}")
    return met.select(F.greatest("x_id", "y_id").alias("a"), F.least("x_id", "y_id").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, words: int = 5, similarity: float | Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents that are linked by similar texts, directly or through others.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of
    the group, one row per row of ``docs``. Two texts are linked when their
    sets of shingles of ``words`` words have at least the given Jaccard
    ``similarity``. Null texts and texts without words are linked with nothing.
    Ids must be unique and not null.
    """
    similarity = Fraction(similarity).limit_denominator(1000)
    found = staged(prefixes(docs, words, similarity, frequent_shingles(docs, words)), "prefixes")
    classes = found.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("id"))
    member = staged(
        found.select("doc_id", "n", "key").join(classes, "key", "left").select(
            "doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("id", "doc_id").alias("id")
        ),
        "equal-sets",
    )
    heads = found.join(member.where("doc_id = id").select("doc_id"), "doc_id", "left_semi").where("n > 0")
    postings = staged(_shared_postings(heads), "postings")
    links = staged(_similar(_likely(_hub_pairs(postings), found, similarity), docs, words, similarity), "hub-links")
    grouped = postings.join(connected_components(links), "id", "left").withColumn("grp", F.coalesce("component_id", "id"))
    more = _similar(_other_pairs(grouped, found, similarity), docs, words, similarity)
    groups = connected_components(links.union(more)).withColumnRenamed("component_id", "grp")
    return member.join(groups, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("grp", "id").alias("component_id")
    )


def near_copy_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return near_copy_groups(read(spark, folder, "documents"), words=3, similarity=Fraction(9, 10))


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: float | Fraction = Fraction(4, 5)) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, with all their columns.

    Of rows that repeat an id, one is kept. Rows without an id are all kept.
    """
    known = docs.where("doc_id is not null")
    first = near_copy_groups(known, words, similarity).where("doc_id = component_id").select("doc_id")
    kept = known.join(first, "doc_id", "left_semi")
    # Only ids are compared to find repeated ones, and only their rows are shuffled.
    repeated = staged(known.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").union(once)
    return kept.union(docs.where("doc_id is null"))
