"""Post identity: a post is a distinct (source_task, id).

A failed chunk is delivered again whole, as identical rows, so copies agree in
every column, ``batch_id`` included. Deduplicating on the key therefore keeps
each post once whichever copy survives, and never moves a post to another
batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

POST_KEY = ["source_task", "id"]


def distinct_posts(
    posts: DataFrame, columns: Sequence[str | Column] | None = None, by: Sequence[str | Column] = POST_KEY
) -> DataFrame:
    """Keep each post once; optionally project to ``columns`` first.

    A column may be an expression: what is derived from a long text, such as
    its length, is then shuffled instead of the text.

    Copies are identical rows, so a plain ``distinct`` over the key and the
    wanted columns keeps one row per post. It plans as a hash aggregate on
    the row. A key-only ``dropDuplicates`` would carry the other columns
    through ``first()`` and fall back to sorting every row. Projecting first
    keeps the shuffle narrow.

    Rows are shuffled before they are compared: copies are few, so a task that
    compared the rows of its files would hold nearly all of them in memory. The
    key is near-unique, so no partition is hot even when one actor or location
    dominates. ``by`` names other columns of the result to shuffle by, in which
    copies agree, where the next step needs the posts grouped by them.
    """
    if columns is not None:
        names = dict.fromkeys([*POST_KEY, *(c for c in columns if isinstance(c, str))])
        posts = posts.select(*names, *(c for c in columns if isinstance(c, Column)))
    return posts.repartition(*by).distinct()
