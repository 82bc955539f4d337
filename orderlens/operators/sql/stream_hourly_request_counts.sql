-- Requests per hour and endpoint, counting each request id once.
SELECT date_trunc('hour', requested_at) AS window_start, endpoint, count(DISTINCT request_id) AS n_requests
FROM api_requests GROUP BY 1, 2
