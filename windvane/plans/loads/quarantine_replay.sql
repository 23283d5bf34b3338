-- uses: quarantine_failed_batches, rechecked_batches, rechecked_winners
SELECT load_seq, coalesce(reason, 'released') AS outcome, row_count,
       (SELECT count(*) FROM rechecked_winners WHERE load_seq = held.load_seq) AS winning_rows
FROM quarantine_failed_batches AS held
JOIN rechecked_batches USING (load_seq)
WHERE NOT accepted
