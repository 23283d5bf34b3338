-- uses: document_readings
SELECT * EXCLUDE (is_valid) FROM document_readings
