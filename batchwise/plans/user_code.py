"""Example user code on the post tables, each equal to a built-in version:
a long-post predicate, a word counter, a word splitter, a location-count fold
and a lookup that loads the actor table once per partition.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from batchwise.operators.counts import empty_count_map
from batchwise.operators.posts import distinct_posts
from batchwise.operators.user_code import Fold, append_with, filter_with, fold_by, map_partitions_with, releasing
from batchwise.sources.tables import read_table, table_path

# Long posts: at least this many code points.
LONG_POST_CHARS = 1000

# The Unicode White_Space characters; a word is a maximal run of anything else.
_WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_RE = re.compile(f"[^{_WHITE_SPACE}]+")


def is_long(text: pd.Series) -> pd.Series:
    """User predicate: text of at least ``LONG_POST_CHARS`` code points."""
    return text.str.len() >= LONG_POST_CHARS


def count_words(text: pd.Series) -> pd.Series:
    """User function: words per text, null for null."""
    return text.str.count(WORD_RE.pattern).astype("Int32")


@udtf(returnType="position: int, word: string", useArrow=True)
class SplitWords:
    """User table function: one row per word of a text, zero for blank or null."""

    def eval(self, text):
        if text is None:
            return
        for position, match in enumerate(WORD_RE.finditer(text)):
            yield position, match.group(0)


class LocationCounts(Fold):
    """User fold: a map from location to posts, null locations skipped."""

    def init(self):
        return {}

    def add(self, state, row):
        if row.location is not None:
            state[row.location] = state.get(row.location, 0) + 1
        return state

    def add_rows(self, state, rows):
        for location, n in rows["location"].value_counts(dropna=True).items():
            state[location] = state.get(location, 0) + int(n)
        return state

    def merge(self, left, right):
        for location, n in right.items():
            left[location] = left.get(location, 0) + n
        return left

    def complete(self, state):
        return dict(sorted(state.items()))


def long_posts(posts: DataFrame) -> DataFrame:
    return filter_with(posts, is_long, ["text"])


def word_counts(posts: DataFrame) -> DataFrame:
    return append_with(posts.select("source_task", "id", "text"), "word_count", count_words, T.IntegerType(), ["text"])


WORDS_SCHEMA = T.StructType(
    [
        T.StructField("source_task", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("word", T.StringType()),
    ]
)


def split_word_batches(batches):
    """User code over Arrow batches: one output row per word, none for blank or null text."""
    find_words = releasing(lambda text: text.str.findall(WORD_RE.pattern))
    for pdf in batches:
        found = find_words(pdf["text"])
        rows = pdf[["source_task", "id"]].assign(word=found).explode("word")
        rows = rows[rows["word"].notna()]
        rows["position"] = rows.groupby(level=0).cumcount().astype("int32")
        yield rows[["source_task", "id", "position", "word"]]


def words_of_posts(posts: DataFrame) -> DataFrame:
    """Words of each post, by user code that emits zero or many rows per post.

    The expansion runs per Arrow batch (``mapInPandas``); :class:`SplitWords`
    is the same logic as a row-at-a-time table function for SQL use.
    """
    p = distinct_posts(posts, ["text"])
    return p.mapInPandas(split_word_batches, WORDS_SCHEMA)


def words_of_posts_lateral(posts: DataFrame) -> DataFrame:
    """The same expansion through the table function and a lateral join."""
    p = distinct_posts(posts, ["text"])
    return p.lateralJoin(SplitWords(F.col("text").outer())).select("source_task", "id", "position", "word")


def location_fold(posts: DataFrame, batches: DataFrame) -> DataFrame:
    p = distinct_posts(posts, ["batch_id", "location"])
    folded = fold_by(p, ["batch_id"], LocationCounts(), ["location"], "location_counts", T.MapType(T.StringType(), T.LongType()))
    grid = batches.select("batch_id").distinct()
    return grid.join(folded, "batch_id", "left").select(
        "batch_id", F.coalesce("location_counts", empty_count_map()).alias("location_counts")
    )


def tag_home_locations(posts: DataFrame, actors_path: str) -> DataFrame:
    """Home location per row by a lookup table each partition loads itself."""
    schema = T.StructType(
        [
            T.StructField("source_task", T.IntegerType()),
            T.StructField("id", T.StringType()),
            T.StructField("actor", T.StringType()),
            T.StructField("home_location", T.StringType()),
        ]
    )

    def setup():
        table = pq.read_table(actors_path, columns=["handle", "location"])
        return dict(zip(table.column("handle").to_pylist(), table.column("location").to_pylist()))

    def process(homes, pdf):
        out = pdf[["source_task", "id", "actor"]].copy()
        out["home_location"] = [homes.get(a) if a is not None else None for a in pdf["actor"]]
        return out

    def teardown(homes):
        homes.clear()

    return map_partitions_with(posts.select("source_task", "id", "actor"), setup, process, teardown, schema)


# ---------------------------------------------------------------- queries


def udf_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    return long_posts(read_table(spark, folder, "posts"))


def udf_append_query(spark: SparkSession, folder: str) -> DataFrame:
    return word_counts(read_table(spark, folder, "posts"))


def udtf_expand_query(spark: SparkSession, folder: str) -> DataFrame:
    return words_of_posts(read_table(spark, folder, "posts"))


def udaf_fold_query(spark: SparkSession, folder: str) -> DataFrame:
    return location_fold(read_table(spark, folder, "posts"), read_table(spark, folder, "batch_log"))


def udf_partition_setup_query(spark: SparkSession, folder: str) -> DataFrame:
    return tag_home_locations(read_table(spark, folder, "posts"), table_path(folder, "actors"))


# ------------------------------------------------------------ statements

LONG_POSTS_SQL = "SELECT * FROM posts WHERE length(text) >= 1000"

WORD_COUNTS_SQL = """
SELECT source_task, id, text,
       len(regexp_extract_all(text, '[^\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+'))::INTEGER
         AS word_count
FROM posts
"""

WORDS_SQL = f"""
WITH p AS (SELECT DISTINCT source_task, id, text FROM posts),
w AS (SELECT source_task, id,
             regexp_extract_all(text, '[^\\t\\n\\x{{0B}}\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+') AS ws
      FROM p)
SELECT source_task, id, (i - 1)::INTEGER AS position, ws[i] AS word
FROM w, range(1, len(ws) + 1) r(i)
"""

PARTITION_SETUP_SQL = """
SELECT p.source_task, p.id, p.actor, a.location AS home_location
FROM posts p LEFT JOIN actors a ON a.handle = p.actor
"""
