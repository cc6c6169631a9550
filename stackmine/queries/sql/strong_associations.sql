-- The confident associations whose lift is three deviations above the mean of their source.
SELECT *, if(min(lift) OVER source = max(lift) OVER source, lift,
             avg(lift) OVER source + 3 * stddev_samp(lift) OVER source) AS lift_threshold
FROM associations
WHERE isfinite(lift)
WINDOW source AS (PARTITION BY src_id)
QUALIFY confidence >= 0.8 AND NOT isnan(confidence) AND lift >= lift_threshold - 1e-9
