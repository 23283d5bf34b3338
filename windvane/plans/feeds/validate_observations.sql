-- uses: checked_features
SELECT response_id, pos, requested_id, reason FROM checked_features WHERE reason IS NOT NULL
