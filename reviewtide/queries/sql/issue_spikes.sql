SELECT term AS keyword, latest, prev, printf('+%.0f%%', (latest / prev - 1) * 100) AS increase
FROM ${stream_issue_spikes} JOIN ${issue_terms} USING (term)
WHERE spike
ORDER BY term_rank
