-- uses: verdicts
SELECT line_id, file_id, yymmdd, n_fields, verdict FROM verdicts
