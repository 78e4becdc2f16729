-- uses: valid_messages
SELECT seq, v.bed_number, v.ts, v.heart_rate, reject_reason
FROM decoded_messages LEFT JOIN valid_messages AS v USING (seq)
