requests AS (
    SELECT DISTINCT *, coalesce(status BETWEEN 200 AND 299, false) AS is_ok FROM load_requests
)
