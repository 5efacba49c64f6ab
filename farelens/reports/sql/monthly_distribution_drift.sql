WITH pooled AS (
    SELECT year_month, metric, metric_value, true AS is_own FROM clean_metrics
    UNION ALL
    SELECT strftime(dropoff_date + INTERVAL 1 MONTH, '%Y-%m'), metric, metric_value, false FROM clean_metrics
), shares AS (
    SELECT *,
           count(*) FILTER (is_own) OVER up_to / count(*) FILTER (is_own) OVER whole AS own_share,
           count(*) FILTER (NOT is_own) OVER up_to / count(*) FILTER (NOT is_own) OVER whole AS previous_share
    FROM pooled
    WINDOW whole AS (PARTITION BY year_month, metric),
           up_to AS (PARTITION BY year_month, metric ORDER BY metric_value)
)
SELECT year_month, metric, count(*) FILTER (is_own) AS services,
       count(*) FILTER (NOT is_own) AS previous_services, max(abs(own_share - previous_share)) AS max_share_gap
FROM shares
GROUP BY year_month, metric
HAVING services > 0 AND previous_services > 0
