SELECT request_id, result_no, label, games_count, avg_value, median_value
FROM saved_requests JOIN {{rankings}} USING (route)
WHERE result_no <= least(greatest(coalesce(top_n, 25), 5), 100)
