"""Synthetic post generation and the statistics that fit and check it.

The generator draws, for post ``k``, an actor by activity weight, a subject
by that actor's interest weights and a sentence uniformly from the pool. Each
draw is a seeded hash of ``(seed, salt, k)``, so any width and any rerun give
the same rows. The fitting queries go the other way: from observed posts back
to smoothed activity and interest distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.dates import format_12h
from batchwise.functions.draws import post_key, seeded_uniform
from batchwise.functions.text import append_hashtag, first_hashtag, java_trim
from batchwise.operators.lookup import with_each
from batchwise.operators.posts import POST_KEY, distinct_posts
from batchwise.operators.sampling import (
    DEFAULT_SEED,
    bernoulli_sample,
    cumulative_vectors,
    flat_dirichlet,
    pick_in_intervals,
    weight_intervals,
    weighted_pick_per_group,
)
from batchwise.operators.sequence import positions, value_blocks
from batchwise.plans.sql import DISTINCT_POSTS_CTE
from batchwise.session import checkpointed
from batchwise.sources.tables import read_table

# Time of the first generated post, 2026-03-02 00:00:00 UTC, in seconds since
# 1970; post k is emitted k seconds later.
GENERATION_START = 1_772_409_600


def sentence_pool(sentences: DataFrame) -> DataFrame:
    """Numbered pool: ``sentence_index`` is the line's dense position by line_no."""
    numbered = positions(
        sentences, [value_blocks(sentences, "line_no")], [F.col("line_no")], col="sentence_index"
    )
    return numbered.select(
        "sentence_index", "line_no", F.col("line").alias("sentence"), java_trim("line").alias("sentence_trimmed")
    )


def compose_post_texts(sentences: DataFrame, subjects: DataFrame) -> DataFrame:
    """Every line with every subject tag: trimmed line, ' #', tag."""
    tags = subjects.select("subject_id", "tag")
    paired = with_each(sentences.select("line_no", "line"), tags)
    return paired.select("line_no", "subject_id", append_hashtag(java_trim("line"), "tag").alias("text"))


def random_weights(actors: DataFrame, subjects: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A flat Dirichlet draw over all subjects for every actor."""
    pairs = with_each(actors.select("actor_id"), subjects.select("subject_id"))
    key = F.concat_ws(":", F.col("actor_id").cast("string"), F.col("subject_id").cast("string"))
    return flat_dirichlet(pairs, "actor_id", key, seed).select("actor_id", "subject_id", "weight")


def interest_vectors(interests: DataFrame) -> DataFrame:
    """Per actor, cumulative weights of its distinct interests by subject_id."""
    return cumulative_vectors(interests, "actor_id", "subject_id", "weight")


def weighted_subject_pick(posts: DataFrame, actors: DataFrame, interests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each post's subject, drawn from its author's interest weights."""
    p = distinct_posts(posts, ["actor"])
    handles = actors.select(F.col("handle"), F.col("actor_id"))
    with_id = p.join(handles, p["actor"] == handles["handle"], "left")
    u = seeded_uniform(seed, "subject", post_key())
    picked = weighted_pick_per_group(with_id, F.col("actor_id"), interest_vectors(interests), "actor_id", u, "subject_id")
    return picked.select("source_task", "id", F.col("subject_id").cast("int"))


def uniform_sentence_pick(posts: DataFrame, sentences: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each post's sentence, drawn uniformly with replacement from the pool."""
    pool = sentence_pool(sentences).select("sentence_index", "line_no")
    size = pool.count()
    if size == 0:
        raise ValueError("the sentence pool is empty")
    p = distinct_posts(posts, [])
    u = seeded_uniform(seed, "sentence", post_key())
    drawn = p.withColumn("sentence_index", F.floor(u * F.lit(size)).cast("bigint"))
    return drawn.join(pool, "sentence_index").select("source_task", "id", "line_no")


def sample_posts(posts: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    return bernoulli_sample(distinct_posts(posts), post_key(), fraction, seed)


def generate_posts(
    spark: SparkSession,
    actors: DataFrame,
    interests: DataFrame,
    subjects: DataFrame,
    sentences: DataFrame,
    n: int = 100_000,
    batch_size: int = 5,
    seed: int = DEFAULT_SEED,
    start: int = 0,
) -> DataFrame:
    """Posts ``k = start .. start + n - 1`` of the generator.

    The row range is split over the cluster by ``spark.range``; every column
    is an expression of ``k``, so a stream can generate any slice of ``k``
    (see :func:`batchwise.streaming.generator.generated_posts_stream`).
    """
    if n < 0 or batch_size <= 0:
        raise ValueError("n must be >= 0 and batch_size > 0")
    ks = spark.range(start, start + n).withColumnRenamed("id", "k")
    return generate_from_keys(ks, actors, interests, subjects, sentences, batch_size, seed)


class GeneratorTables:
    """The small tables a generator run picks from, built once and reused.

    ``persist`` keeps them across micro-batches of a stream; they are bounded
    by the actor, interest and sentence tables, not by the generated rows.
    """

    def __init__(self, actors: DataFrame, interests: DataFrame, subjects: DataFrame, sentences: DataFrame, persist: bool = False):
        active = actors.filter(F.col("activity") > 0).select("actor_id", "handle", "location", "activity")
        self.intervals, self.buckets = weight_intervals(active, "actor_id", "activity")
        self.vectors = interest_vectors(interests)
        self.tags = subjects.select(F.col("subject_id").alias("_sid"), "tag")
        self.pool = sentence_pool(sentences).select("sentence_index", "sentence_trimmed")
        if persist:
            self.intervals, self.vectors, self.tags, self.pool = (
                df.persist() for df in (self.intervals, self.vectors, self.tags, self.pool)
            )
        self.pool_size = self.pool.count()
        if self.pool_size == 0:
            raise ValueError("the sentence pool is empty")

    def release(self) -> None:
        for df in (self.intervals, self.vectors, self.tags, self.pool):
            df.unpersist()


def generate_from_keys(
    ks: DataFrame,
    actors: DataFrame,
    interests: DataFrame,
    subjects: DataFrame,
    sentences: DataFrame,
    batch_size: int = 5,
    seed: int = DEFAULT_SEED,
    tables: GeneratorTables | None = None,
) -> DataFrame:
    """Generated posts for the row numbers in column ``k`` of ``ks``."""
    t = tables or GeneratorTables(actors, interests, subjects, sentences)
    k = F.col("k").cast("string")
    with_actor = pick_in_intervals(ks, seeded_uniform(seed, "actor", k), t.intervals, t.buckets)
    with_subject = weighted_pick_per_group(
        with_actor, F.col("actor_id"), t.vectors, "actor_id", seeded_uniform(seed, "subject", k), "subject_id"
    )
    with_tag = with_subject.join(t.tags, F.col("subject_id") == F.col("_sid"), "left")
    with_index = with_tag.withColumn(
        "sentence_index", F.floor(seeded_uniform(seed, "sentence", k) * F.lit(t.pool_size)).cast("bigint")
    )
    with_line = with_index.join(t.pool, "sentence_index", "left")

    emitted = F.timestamp_seconds(F.lit(GENERATION_START) + F.col("k"))
    return with_line.select(
        F.floor(F.col("k") / F.lit(batch_size)).cast("bigint").alias("batch_id"),
        (F.col("k") + 1).cast("string").alias("id"),
        append_hashtag("sentence_trimmed", "tag").alias("text"),
        F.col("handle").alias("actor"),
        "location",
        format_12h(emitted).alias("date"),
    )


def considered_posts(posts: DataFrame, actors: DataFrame, subjects: DataFrame) -> DataFrame:
    """Posts by a known handle whose first hashtag is a known subject tag.

    Returns the post's key, ``actor_id`` and ``subject_id``.
    """
    p = distinct_posts(posts, ["actor", first_hashtag("text").alias("tag")])
    handles = actors.select("handle", "actor_id")
    tags = subjects.select("tag", "subject_id")
    joined = p.join(handles, p["actor"] == handles["handle"], "inner").join(
        tags, "tag", "inner"
    )
    return joined.select(*POST_KEY, "actor_id", "subject_id")


def fit_post_generator(posts: DataFrame, actors: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add-one smoothed activity and per-actor interest estimates."""
    seen = considered_posts(posts, actors, subjects)
    # One row per actor and subject, which three steps below read.
    pair_counts = checkpointed(seen.groupBy("actor_id", "subject_id").agg(F.count(F.lit(1)).alias("n_as")))
    actor_counts = pair_counts.groupBy("actor_id").agg(F.sum("n_as").alias("n_a"))
    total = actor_counts.agg(F.sum("n_a")).first()[0] or 0
    a_count = actors.count()
    s_count = subjects.count()
    grid = with_each(actors.select("actor_id"), subjects.select("subject_id"))
    full = grid.join(actor_counts, "actor_id", "left").join(pair_counts, ["actor_id", "subject_id"], "left")
    n_a = F.coalesce("n_a", F.lit(0))
    return full.select(
        "actor_id",
        "subject_id",
        ((n_a + 1) / F.lit(float(total + a_count))).alias("activity"),
        ((F.coalesce("n_as", F.lit(0)) + 1) / (n_a + F.lit(s_count))).cast("double").alias("interest"),
    )


def interest_fit(posts: DataFrame, actors: DataFrame, interests: DataFrame, subjects: DataFrame) -> DataFrame:
    """Observed tag counts per actor and subject next to ``n * weight``."""
    seen = considered_posts(posts, actors, subjects)
    pair_counts = seen.groupBy("actor_id", "subject_id").agg(F.count(F.lit(1)).alias("observed"))
    actor_counts = pair_counts.groupBy("actor_id").agg(F.sum("observed").alias("n"))
    rows = interests.select("actor_id", "subject_id", "weight").dropDuplicates(["actor_id", "subject_id"])
    return (
        rows.join(actor_counts, "actor_id", "inner")
        .join(pair_counts, ["actor_id", "subject_id"], "left")
        .select(
            "actor_id",
            "subject_id",
            F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
            (F.col("n") * F.col("weight")).alias("expected"),
        )
    )


def rebatch(posts: DataFrame, n: int = 100, id_block: int = 65_536) -> DataFrame:
    """Number deduplicated posts by (batch_id, source_task, id as integer) and cut
    them into new batches of ``n``.

    Positions come from block offsets: blocks are runs of ids of one chunk,
    offsets are summed per batch and then over the batches, so no window
    spans the whole table. They are counted from the posts' keys alone.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    number = F.col("id").try_cast("bigint")
    # Ids that are no 64-bit integers come last, in a block of their own.
    block = F.coalesce(F.floor(number / F.lit(id_block)), F.lit(2**62)).alias("_block")
    # Copies are dropped where their block is numbered, so long texts are shuffled once.
    blocked = lambda *columns: distinct_posts(posts, ["batch_id", *columns, block], by=["batch_id", "source_task", "_block"])
    numbered = positions(
        blocked("text", "actor", "location", "date"),
        [F.col("source_task"), F.col("_block")],
        [number, F.col("id")],
        outer=["batch_id"],
        col="_pos",
        keys=blocked(),
    )
    return numbered.select(
        F.floor(F.col("_pos") / F.lit(n)).cast("bigint").alias("new_batch_id"),
        "batch_id", "source_task", "id", "text", "actor", "location", "date",
    )


# ---------------------------------------------------------------- queries


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def sentence_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    return sentence_pool(read_table(spark, folder, "sentences")).drop("line_no")


def compose_post_texts_query(spark: SparkSession, folder: str) -> DataFrame:
    return compose_post_texts(*_tables(spark, folder, "sentences", "subjects"))


def random_weights_query(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return random_weights(*_tables(spark, folder, "actors", "subjects"), seed=seed)


def weighted_pick_query(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return weighted_subject_pick(*_tables(spark, folder, "posts", "actors", "interests"), seed=seed)


def uniform_pick_query(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return uniform_sentence_pick(*_tables(spark, folder, "posts", "sentences"), seed=seed)


def sample_posts_query(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    return sample_posts(read_table(spark, folder, "posts"), fraction)


def generate_posts_query(spark: SparkSession, folder: str, n: int = 100_000, batch_size: int = 5) -> DataFrame:
    actors, interests, subjects, sentences = _tables(spark, folder, "actors", "interests", "subjects", "sentences")
    return generate_posts(spark, actors, interests, subjects, sentences, n, batch_size)


def fit_post_generator_query(spark: SparkSession, folder: str) -> DataFrame:
    return fit_post_generator(*_tables(spark, folder, "posts", "actors", "subjects"))


def interest_fit_query(spark: SparkSession, folder: str) -> DataFrame:
    return interest_fit(*_tables(spark, folder, "posts", "actors", "interests", "subjects"))


def rebatch_posts_query(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return rebatch(read_table(spark, folder, "posts"), n)


# ------------------------------------------------------------ statements

# u(salt, key) in DuckDB: the first 8 hex digits of md5('42:salt:key'), centred.
_U = "((('0x' || substr(md5('42:{salt}:' || {key}), 1, 8))::BIGINT + 0.5) / 4294967296.0)"

SENTENCE_POOL_SQL = """
SELECT (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS sentence_index, line AS sentence,
       regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS sentence_trimmed
FROM sentences
"""

COMPOSE_POST_TEXTS_SQL = """
SELECT line_no, subject_id, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') || ' #' || tag AS text
FROM sentences, subjects
"""

RANDOM_WEIGHTS_SQL = f"""
WITH e AS (SELECT actor_id, subject_id, -ln({_U.format(salt='interest', key="actor_id || ':' || subject_id")}) AS e
           FROM actors, subjects)
SELECT actor_id, subject_id, e / sum(e) OVER (PARTITION BY actor_id) AS weight FROM e
"""

WEIGHTED_PICK_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
d AS (SELECT DISTINCT actor_id, subject_id, weight FROM interests),
c AS (SELECT actor_id, subject_id,
             sum(weight) OVER (PARTITION BY actor_id ORDER BY subject_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(weight) OVER (PARTITION BY actor_id) AS cum,
             row_number() OVER (PARTITION BY actor_id ORDER BY subject_id DESC) AS from_end
      FROM d),
u AS (SELECT p.source_task, p.id, a.actor_id, {_U.format(salt='subject', key="p.source_task || ':' || p.id")} AS u
      FROM p LEFT JOIN actors a ON a.handle = p.actor)
SELECT u.source_task, u.id,
       coalesce(min(c.subject_id) FILTER (WHERE c.cum >= u.u), max(c.subject_id) FILTER (WHERE c.from_end = 1))::INTEGER
         AS subject_id
FROM u LEFT JOIN c ON c.actor_id = u.actor_id
GROUP BY u.source_task, u.id
"""

UNIFORM_PICK_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
s AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS pos, line_no FROM sentences),
u AS (SELECT source_task, id, floor({_U.format(salt='sentence', key="source_task || ':' || id")}
                                    * (SELECT count(*) FROM sentences))::BIGINT AS pos FROM p)
SELECT u.source_task, u.id, s.line_no FROM u JOIN s USING (pos)
"""

SAMPLE_POSTS_SQL = f"""
SELECT DISTINCT * FROM posts
WHERE {_U.format(salt='sample', key="source_task || ':' || id")} < 0.01
"""

FIT_POST_GENERATOR_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
t AS (SELECT a.actor_id, s.subject_id FROM p
      JOIN actors a ON a.handle = p.actor
      JOIN subjects s ON s.tag = regexp_extract(p.text, '^[^#]*#([\\p{{L}}\\p{{Nd}}_]+)', 1)),
pc AS (SELECT actor_id, subject_id, count(*) AS n_as FROM t GROUP BY 1, 2),
ac AS (SELECT actor_id, count(*) AS n_a FROM t GROUP BY 1)
SELECT a.actor_id, s.subject_id,
       (coalesce(ac.n_a, 0) + 1) / ((SELECT count(*) FROM t) + (SELECT count(*) FROM actors)) AS activity,
       (coalesce(pc.n_as, 0) + 1) / (coalesce(ac.n_a, 0) + (SELECT count(*) FROM subjects)) AS interest
FROM actors a CROSS JOIN subjects s
LEFT JOIN ac ON ac.actor_id = a.actor_id
LEFT JOIN pc ON pc.actor_id = a.actor_id AND pc.subject_id = s.subject_id
"""

INTEREST_FIT_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
t AS (SELECT a.actor_id, s.subject_id FROM p
      JOIN actors a ON a.handle = p.actor
      JOIN subjects s ON s.tag = regexp_extract(p.text, '^[^#]*#([\\p{{L}}\\p{{Nd}}_]+)', 1)),
pc AS (SELECT actor_id, subject_id, count(*) AS observed FROM t GROUP BY 1, 2),
ac AS (SELECT actor_id, count(*) AS n FROM t GROUP BY 1),
i AS (SELECT DISTINCT actor_id, subject_id, weight FROM interests)
SELECT i.actor_id, i.subject_id, coalesce(pc.observed, 0) AS observed, ac.n * i.weight AS expected
FROM i JOIN ac USING (actor_id) LEFT JOIN pc USING (actor_id, subject_id)
"""

REBATCH_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
o AS (SELECT *, row_number() OVER (ORDER BY batch_id, source_task, try_cast(id AS BIGINT), id) - 1 AS pos FROM p)
SELECT (pos // 100)::BIGINT AS new_batch_id, batch_id, source_task, id, text, actor, location, date FROM o
"""

GENERATE_POSTS_SQL = f"""
WITH k AS (SELECT range AS k FROM range(100000)),
a AS (SELECT actor_id, handle, location,
             sum(activity) OVER (ORDER BY actor_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(activity) OVER () AS cum,
             row_number() OVER (ORDER BY actor_id DESC) AS from_end
      FROM actors WHERE activity > 0),
ka AS (SELECT k.k, {_U.format(salt='actor', key='k.k')} AS u FROM k),
pa AS (SELECT ka.k, coalesce(min(a.actor_id) FILTER (WHERE a.cum >= ka.u),
                             max(a.actor_id) FILTER (WHERE a.from_end = 1)) AS actor_id
       FROM ka, a GROUP BY ka.k),
d AS (SELECT DISTINCT actor_id, subject_id, weight FROM interests),
c AS (SELECT actor_id, subject_id,
             sum(weight) OVER (PARTITION BY actor_id ORDER BY subject_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(weight) OVER (PARTITION BY actor_id) AS cum,
             row_number() OVER (PARTITION BY actor_id ORDER BY subject_id DESC) AS from_end
      FROM d),
ps AS (SELECT pa.k, pa.actor_id,
              coalesce(min(c.subject_id) FILTER (WHERE c.cum >= {_U.format(salt='subject', key='pa.k')}),
                       max(c.subject_id) FILTER (WHERE c.from_end = 1)) AS subject_id
       FROM pa LEFT JOIN c ON c.actor_id = pa.actor_id GROUP BY pa.k, pa.actor_id),
s AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS pos,
             regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS line FROM sentences)
SELECT (ps.k // 5)::BIGINT AS batch_id, (ps.k + 1)::VARCHAR AS id,
       CASE WHEN sj.tag IS NOT NULL THEN s.line || ' #' || sj.tag END AS text,
       a.handle AS actor, a.location,
       strftime(TIMESTAMP '2026-03-02 00:00:00' + ps.k * INTERVAL 1 SECOND, '%Y-%m-%d %I:%M:%S %p') AS date
FROM ps
JOIN a ON a.actor_id = ps.actor_id
LEFT JOIN subjects sj ON sj.subject_id = ps.subject_id
JOIN s ON s.pos = floor({_U.format(salt='sentence', key='ps.k')} * (SELECT count(*) FROM sentences))
"""
