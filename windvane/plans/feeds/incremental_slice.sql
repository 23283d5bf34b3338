-- uses: kept_features
SELECT * EXCLUDE (reason) FROM kept_features WHERE reason IS NULL
