"""Each query against a DuckDB statement of what it returns, at sf0.01."""

import pytest

from batchwise.plans import actors, conform, counts, generation, hashtags, quality, sessions, user_code
from batchwise.streaming import generator, jobs
from tests.conftest import duck
from tests.helpers import bag

CASES = [
    (actors.lookup_location_query, actors.LOOKUP_LOCATION_SQL),
    (actors.location_mismatch_query, actors.LOCATION_MISMATCH_SQL),
    (actors.home_location_counts_per_batch_query, actors.HOME_LOCATION_COUNTS_SQL),
    (actors.actor_activity_share_query, actors.ACTIVITY_SHARE_SQL),
    (actors.validate_interests_query, actors.VALIDATE_INTERESTS_SQL),
    (counts.top_n_of_map_query, counts.TOP_LOCATIONS_MAP_SQL),
    (counts.top_n_per_batch_query, counts.TOP_LOCATIONS_PER_BATCH_SQL),
    (counts.top_actors_per_batch_query, counts.TOP_ACTORS_SQL),
    (counts.batch_location_summary_query, counts.LOCATION_SUMMARY_SQL),
    (counts.location_totals_query, counts.LOCATION_TOTALS_SQL),
    (counts.clean_location_counts_query, counts.CLEAN_LOCATION_COUNTS_SQL),
    (counts.actor_activity_span_query, counts.ACTOR_ACTIVITY_SPAN_SQL),
    (counts.actor_counts_per_batch_query, counts.ACTOR_COUNTS_SQL),
    (counts.shard_location_maps_query, counts.SHARD_LOCATION_MAPS_SQL),
    (hashtags.top_hashtags_per_batch_query, hashtags.TOP_HASHTAGS_SQL),
    (hashtags.actor_hashtag_counts_query, hashtags.ACTOR_HASHTAG_COUNTS_SQL),
    (hashtags.hashtag_count_map_per_batch_query, hashtags.HASHTAG_MAP_SQL),
    (hashtags.location_hashtag_counts_query, hashtags.LOCATION_HASHTAG_COUNTS_SQL),
    (hashtags.approx_hashtag_heavy_hitters_query, hashtags.HEAVY_HITTERS_SQL),
    (quality.replayed_chunks_query, quality.REPLAYED_CHUNKS_SQL),
    (quality.trim_text_query, quality.TRIM_TEXT_SQL),
    (quality.dedupe_replays_query, quality.DEDUPE_REPLAYS_SQL),
    (quality.batch_completeness_query, quality.BATCH_COMPLETENESS_SQL),
    (quality.late_posts_query, quality.LATE_POSTS_SQL),
    (quality.format_date_query, quality.FORMAT_DATES_SQL),
    (quality.id_gap_report_query, quality.ID_GAPS_SQL),
    (generation.compose_post_texts_query, generation.COMPOSE_POST_TEXTS_SQL),
    (generation.random_weights_query, generation.RANDOM_WEIGHTS_SQL),
    (generation.weighted_pick_query, generation.WEIGHTED_PICK_SQL),
    (generation.uniform_pick_query, generation.UNIFORM_PICK_SQL),
    (generation.sample_posts_query, generation.SAMPLE_POSTS_SQL),
    (generation.interest_fit_query, generation.INTEREST_FIT_SQL),
    (generation.fit_post_generator_query, generation.FIT_POST_GENERATOR_SQL),
    (generation.rebatch_posts_query, generation.REBATCH_SQL),
    (generation.generate_posts_query, generation.GENERATE_POSTS_SQL),
    (generation.sentence_scan_query, generation.SENTENCE_POOL_SQL),
    (user_code.udf_filter_query, user_code.LONG_POSTS_SQL),
    (user_code.udf_append_query, user_code.WORD_COUNTS_SQL),
    (user_code.udaf_fold_query, counts.LOCATION_MAP_SQL),
    (jobs.batch_location_counts_query, counts.LOCATION_COUNTS_SQL),
    (jobs.batch_location_map_query, counts.LOCATION_MAP_SQL),
    (jobs.batch_post_counts_query, counts.POST_COUNTS_SQL),
    (jobs.hashtag_counts_per_batch_query, hashtags.HASHTAG_COUNTS_SQL),
    (jobs.cumulative_location_counts_query, counts.CUMULATIVE_LOCATION_COUNTS_SQL),
    (jobs.hourly_activity_query, jobs.HOURLY_ACTIVITY_SQL),
    (jobs.stream_all_posts_query, jobs.ALL_POSTS_SQL),
    (jobs.stream_uppercase_text_query, jobs.UPPERCASE_TEXT_SQL),
    (jobs.lookup_location_stream_query, actors.LOOKUP_LOCATION_SQL),
    (jobs.parallel_actor_filter_query, jobs.ACTOR_POSTS_SQL),
    (sessions.actor_sessions_query, sessions.ACTOR_SESSIONS_SQL),
    (conform.conform_posts_query, conform.CONFORM_POSTS_SQL),
    (hashtags.hashtag_co_occurrence_query, hashtags.HASHTAG_PAIRS_SQL),
    (generator.generated_stream_job_query, generator.GENERATED_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb(spark, small, query, sql):
    df = query(spark, small)
    con = duck(small)
    expected = con.execute(sql).fetchall()
    assert [d[0] for d in con.description] == df.columns
    assert bag(df.collect()) == bag(expected)
