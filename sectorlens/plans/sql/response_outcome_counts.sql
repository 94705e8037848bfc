-- Landed responses per market and outcome, with the latest fetch time.
SELECT c.universe_id, c.outcome, count(*)::BIGINT AS n, max(p.fetched_at) AS last_fetched_at
FROM ({classify_responses}) c JOIN pbr_responses p USING (response_id) GROUP BY ALL
