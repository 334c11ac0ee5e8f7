SELECT e.user_id, e.category, CAST(sum(w.weight) AS BIGINT) AS affinity
FROM enriched e JOIN weighted w USING (event_id), params
WHERE e.version IS NOT NULL AND e.event_time < params.t
GROUP BY 1, 2
