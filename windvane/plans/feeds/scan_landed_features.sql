-- uses: raw_features
SELECT * EXCLUDE (timestamp_given, bad_measure) FROM raw_features
