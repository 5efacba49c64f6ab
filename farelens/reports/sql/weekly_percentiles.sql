SELECT year_week, metric, count(*) AS services, quantile_cont(metric_value, 0.5) AS p50,
       quantile_cont(metric_value, 0.9) AS p90, quantile_cont(metric_value, 0.99) AS p99,
       stddev_pop(metric_value) AS std_dev
FROM clean_metrics
GROUP BY ALL
