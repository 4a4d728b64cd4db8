WITH late AS (SELECT delay_days::BIGINT AS days FROM deliveries WHERE is_late = 1),
bins AS (
    SELECT unnest(range(1, 31))::INT AS bin_no, min(days) - if(min(days) = max(days), 0.5, 0) AS low,
        greatest(max(days) - min(days), 1) AS span, avg(days) AS mean_delay
    FROM late HAVING count(*) > 0
)
SELECT bin_no, low + span * (bin_no - 1) / 30 AS lower_edge, low + span * bin_no / 30 AS upper_edge,
    (SELECT count(*) FROM late
        WHERE 30 * (days - low) >= span * (bin_no - 1) AND (30 * (days - low) < span * bin_no OR bin_no = 30))
        AS order_count,
    mean_delay
FROM bins
