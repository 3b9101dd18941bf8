"""Shared pieces of the DuckDB statements that state what queries return.

Each query module keeps its own statement beside its code; these are the
common table expressions they start from.
"""

# Each post once: copies of a replayed chunk are identical rows.
DISTINCT_POSTS_CTE = "p AS (SELECT DISTINCT * FROM posts)"

# Distinct hashtags per post: '#' then the longest run of letters, digits and '_'.
POST_TAGS_CTE = (
    "pt AS (SELECT DISTINCT batch_id, source_task, id, actor, location, "
    "unnest(regexp_extract_all(text, '#([\\p{L}\\p{Nd}_]+)', 1)) AS hashtag FROM p)"
)
