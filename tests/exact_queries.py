"""Mapping from each query with an exact expected result to its reference SQL."""

from starmatch.queries import (
    collaborative_sql,
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    model,
    model_sql,
    ratings,
    ratings_sql,
    shared_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)

EXACT_QUERIES = {
    ingestion.ingest_ratings_csv: ingestion_sql.PARSED_RATINGS,
    ingestion.ingest_requests_csv: ingestion_sql.PARSED_REQUESTS,
    ingestion.ingest_users_json: ingestion_sql.PARSED_USERS,
    ingestion.ingest_businesses_json: ingestion_sql.PARSED_BUSINESSES,
    ingestion.load_input_folder: ingestion_sql.LINE_COUNTS,
    ingestion.predict_item_cf_from_csv: ingestion_sql.ITEM_PREDICTIONS_FROM_LINES,
    ratings.audit_ratings: ratings_sql.RATING_FINDINGS,
    ratings.rating_matrix: ratings_sql.RATING_MATRIX,
    ratings.user_rating_means: ratings_sql.USER_MEANS,
    ratings.business_rating_means: ratings_sql.BUSINESS_MEANS,
    ratings.popular_business_residuals: ratings_sql.POPULAR_RESIDUALS,
    ratings.indexed_rating_matrix: ratings_sql.INDEXED_MATRIX,
    ratings.user_rating_vectors: ratings_sql.USER_VECTORS,
    ratings.split_latest_ratings: ratings_sql.LATEST_HELD_OUT,
    ratings.dense_rating_core: ratings_sql.DENSE_CORE,
    ratings.fit_rating_biases: ratings_sql.RATING_BIASES,
    ratings.pairwise_workload: ratings_sql.PAIRING_COST,
    model.user_features: model_sql.USER_FEATURES,
    model.business_features: model_sql.BUSINESS_FEATURES,
    model.feature_fill_values: model_sql.FILL_VALUES,
    model.training_table: model_sql.TRAINING_ROWS,
    model.scoring_table: model_sql.SCORING_ROWS,
    model.feature_label_correlations: model_sql.LABEL_CORRELATIONS,
    model.check_feature_drift: model_sql.FEATURE_DRIFT,
    evaluation.evaluate_cf_predictors: evaluation_sql.COLLABORATIVE_ERRORS,
    evaluation.evaluate_recommendations: evaluation_sql.RANKING_QUALITY,
    evaluation.sweep_neighbor_limit: evaluation_sql.ERRORS_BY_NEIGHBOR_LIMIT,
    evaluation.sweep_min_support: evaluation_sql.ERRORS_BY_MIN_SUPPORT,
    evaluation.backtest_mean_predictions: evaluation_sql.MEAN_BACKTEST,
    updates.merge_rating_feed: updates_sql.MERGED_RATINGS,
    updates.merge_business_profiles: updates_sql.MERGED_BUSINESS_PROFILES,
    updates.refresh_similar_businesses: updates_sql.SIMILARITY_CHANGES,
    updates.refresh_gated_similarity: updates_sql.GATED_WEIGHT_CHANGES,
    updates.refresh_item_cf_predictions: updates_sql.ITEM_PREDICTION_CHANGES,
    streams.stream_ingest_ratings_csv: streams_sql.ACCEPTED_RATING_LINES,
    streams.stream_rating_matrix: shared_sql.LATEST_EVENTS,
    streams.stream_business_means: streams_sql.FINAL_BUSINESS_MEANS,
    streams.stream_daily_ratings: streams_sql.DAILY_RATINGS,
    streams.stream_newly_popular: streams_sql.NEWLY_POPULAR_BUSINESSES,
    streams.stream_similar_businesses: streams_sql.FINAL_SIMILAR_BUSINESSES,
    streams.stream_item_cf_requests: collaborative_sql.ITEM_PREDICTIONS,
    streams.stream_prediction_error: streams_sql.DAILY_PREDICTION_ERROR,
}
