-- One row per flight and categorical feature.
-- uses: flight_features
SELECT upcoming, flight_id, unnest(range(9)) AS feature_no,
    unnest([
        'airline', 'airline_code', 'origin', 'dest', 'origin_state', 'dest_state',
        'dep_time_bucket', 'season', 'distance_band'
    ]) AS feature,
    unnest([
        airline, airline_code, origin, dest, origin_state, dest_state,
        dep_time_bucket, season, distance_band
    ]) AS category
FROM flight_features
