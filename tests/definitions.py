"""Mapping from each query to its reference SQL definition, for queries that have one."""

from cotaste.plans import (
    deliveries,
    deliveries_sql,
    files,
    files_sql,
    graphs,
    graphs_sql,
    lists,
    lists_sql,
    related,
    related_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)

SQL_DEFINITIONS = {
    lists.recommend: lists_sql.RECOMMEND,
    lists.top_recommendations: lists_sql.TOP_RECOMMENDATIONS,
    lists.top_recommendations_unrounded: lists_sql.TOP_RECOMMENDATIONS_UNROUNDED,
    lists.explain_recommendations: lists_sql.EXPLAIN_RECOMMENDATIONS,
    lists.recommend_for_new_ratings: lists_sql.RECOMMEND_FOR_NEW_RATINGS,
    lists.recommend_pruned_matrix: lists_sql.RECOMMEND_PRUNED_MATRIX,
    lists.recommend_from_watches: lists_sql.RECOMMEND_FROM_WATCHES,
    lists.recommend_time_decayed: lists_sql.RECOMMEND_TIME_DECAYED,
    lists.recommend_with_fallback: lists_sql.RECOMMEND_WITH_FALLBACK,
    lists.allocate_recommendations: lists_sql.ALLOCATE_RECOMMENDATIONS,
    lists.onboarding_items: lists_sql.ONBOARDING_ITEMS,
    lists.item_audiences: lists_sql.ITEM_AUDIENCES,
    lists.diversify_recommendations: lists_sql.DIVERSIFY_RECOMMENDATIONS,
    files.recommend_from_files: files_sql.RECOMMEND_FROM_FILES,
    files.job_profiles: files_sql.JOB_PROFILES,
    files.job_cooccurrence: files_sql.JOB_COOCCURRENCE,
    files.job_scoring: files_sql.JOB_SCORING,
    files.job_recommendations: files_sql.JOB_RECOMMENDATIONS,
    files.load_ratings: files_sql.TYPED_RATING_LINES,
    files.profile_items: files_sql.PROFILE_ITEMS,
    files.normalized_matrix: files_sql.NORMALIZED_MATRIX,
    files.scan_ratings: files_sql.TYPED_RATING_LINES,
    files.scan_history: files_sql.TYPED_HISTORY_LINES,
    files.scan_profiles: files_sql.TYPED_PROFILE_LINES,
    files.scan_cooccurrence: files_sql.TYPED_MATRIX_LINES,
    files.scan_scores: files_sql.TYPED_SCORE_LINES,
    files.scan_titles: files_sql.TYPED_TITLE_LINES,
    files.sink_profiles: files_sql.PROFILE_LISTING,
    files.sink_cooccurrence: files_sql.MATRIX_LISTING,
    files.sink_scores: files_sql.SCORE_LISTING,
    files.sink_recommendations: files_sql.RECOMMENDATION_LISTING,
    steps.rating_entries: steps_sql.RATING_ENTRIES,
    steps.user_profiles: steps_sql.USER_PROFILES,
    steps.watch_lists: steps_sql.WATCH_LISTS,
    steps.latest_titles: steps_sql.LATEST_TITLES,
    steps.item_pairs: steps_sql.ITEM_PAIRS,
    steps.cooccurrence: steps_sql.COOCCURRENCE,
    steps.item_totals: steps_sql.ITEM_TOTALS,
    steps.normalizer_join: steps_sql.CELLS_WITH_TOTALS,
    steps.item_neighbors: steps_sql.ITEM_NEIGHBORS,
    steps.candidate_join: steps_sql.CANDIDATE_CELLS,
    steps.score_terms: steps_sql.SCORE_TERMS,
    steps.weighted_terms: steps_sql.WEIGHTED_TERMS,
    steps.rounded_terms: steps_sql.ROUNDED_TERMS,
    steps.user_item_scores: steps_sql.USER_ITEM_SCORES,
    steps.exclude_watched: steps_sql.UNWATCHED_SCORES,
    steps.attach_titles: steps_sql.TITLED_SCORES,
    steps.order_by_user: steps_sql.POSITIONS_BY_USER,
    steps.order_by_pair_key: steps_sql.POSITIONS_BY_PAIR_KEY,
    deliveries.upsert_ratings: deliveries_sql.UPSERT_RATINGS,
    deliveries.merge_watch_history: deliveries_sql.MERGE_WATCH_HISTORY,
    deliveries.merge_titles: deliveries_sql.MERGE_TITLES,
    deliveries.merge_profiles: deliveries_sql.MERGE_PROFILES,
    deliveries.update_cooccurrence: deliveries_sql.UPDATE_COOCCURRENCE,
    deliveries.expire_cooccurrence: deliveries_sql.EXPIRE_COOCCURRENCE,
    deliveries.refresh_recommendations: deliveries_sql.REFRESH_RECOMMENDATIONS,
    deliveries.erase_dormant_users: deliveries_sql.ERASURE_RECEIPT,
    related.similar_items: related_sql.SIMILAR_ITEMS,
    related.item_rating_similarity: related_sql.ITEM_RATING_SIMILARITY,
    related.significant_item_pairs: related_sql.SIGNIFICANT_ITEM_PAIRS,
    related.association_rules: related_sql.ASSOCIATION_RULES,
    related.next_watch_transitions: related_sql.NEXT_WATCH_TRANSITIONS,
    related.session_cooccurrence: related_sql.SESSION_COOCCURRENCE,
    related.bought_together: related_sql.BOUGHT_TOGETHER,
    reports.validate_ratings: reports_sql.DAILY_RATING_REPORT,
    reports.audit_stored_matrix: reports_sql.AUDIT_STORED_MATRIX,
    reports.matrix_drift: reports_sql.MATRIX_DRIFT,
    reports.missing_references: reports_sql.MISSING_REFERENCES,
    reports.item_rating_stats: reports_sql.ITEM_RATING_STATS,
    reports.user_fanout: reports_sql.USER_FANOUT,
    reports.rounding_loss: reports_sql.ROUNDING_LOSS,
    reports.item_exposure: reports_sql.ITEM_EXPOSURE,
    reports.holdout_split: reports_sql.HOLDOUT_SPLIT,
    reports.ranking_metrics: reports_sql.RANKING_METRICS,
    reports.compare_scoring_rules: reports_sql.COMPARE_SCORING_RULES,
    reports.replay_scores: reports_sql.SCORES_ON_ARRIVAL,
    reports.predict_ratings_neighbors: reports_sql.PREDICT_RATINGS_NEIGHBORS,
    reports.approx_heavy_pairs: reports_sql.HEAVY_PAIRS,
    streams.stream_load_ratings: streams_sql.STREAM_LOAD_RATINGS,
    streams.stream_current_ratings: streams_sql.STREAM_CURRENT_RATINGS,
    streams.stream_user_profiles: streams_sql.STREAM_USER_PROFILES,
    streams.stream_cooccurrence: streams_sql.STREAM_COOCCURRENCE,
    streams.stream_scoring: streams_sql.STREAM_SCORING,
    streams.stream_exclude_watched: streams_sql.STREAM_EXCLUDE_WATCHED,
    streams.stream_trending_items: streams_sql.STREAM_TRENDING_ITEMS,
    streams.stream_rated_after_watch: streams_sql.STREAM_RATED_AFTER_WATCH,
    graphs.item_components: graphs_sql.ITEM_COMPONENTS,
    graphs.item_communities: graphs_sql.ITEM_COMMUNITIES,
    graphs.dense_rating_core: graphs_sql.DENSE_RATING_CORE,
}
