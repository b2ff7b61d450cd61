"""Job output paths, relative to the output folder. Each is a published table."""

CLEAN_LISTINGS = "listings_clean"
FEATURE_TABLE = "listings_features"
SEGMENTED_LISTINGS = "listings_segmented"
MODEL_PREDICTIONS = "listings_predicted"
STORE = "store"

SEGMENT_ASSIGNMENTS = "listing_segments"
PREDICTIONS = "listing_predictions"
NEW_LISTING_SCORES = "new_listing_scores"
MERGED_LISTINGS = "listings"
MERGED_SELLERS = "sellers"
UPLOADED_LISTINGS = "listings_uploaded"
QUARANTINE = "quarantine"
QUERY_RESULTS = "results"
EXPORTS = "exports"
STREAMS = "streams"

SEGMENT_MODEL = "models/segments"
PRICE_MODEL = "models/price_trees"
MARKET_SNAPSHOT = "models/market"

CLEANING_REPORT = "reports/cleaning"
FEATURE_DESCRIPTIONS = "reports/feature_descriptions"
EXPLORATION = "reports/exploration"
SEGMENT_COUNT_TRIALS = "reports/segment_count_trials"
SEGMENT_COMPARISON = "reports/segment_comparison"
HIERARCHY_REPORT = "reports/hierarchy"
SEGMENT_PROFILES = "reports/segment_profiles"
TRAINING = "reports/training"
MODEL_METRICS = "reports/model_metrics"
LOGGED_MODEL_METRICS = "reports/logged_model_metrics"
SEGMENT_SUMMARY = "reports/segment_summary"
MARKETPLACE_REPORT = "reports/marketplace"
HEALTH = "reports/health"
FINISHED_STAGES = "reports/stages"
RUN_TIMES = "reports/run_times"
