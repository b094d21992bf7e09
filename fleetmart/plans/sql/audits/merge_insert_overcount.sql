WITH $rentals, $placed, $history, $merged_history,
copies AS (
    SELECT batch_date,
           (car_key + pickup_location_key + dropoff_location_key + start_date_key + end_date_key
               IS NOT NULL)::INTEGER AS placed,
           (round(total_rental_amount::VARCHAR::DECIMAL(38, 20), 2) * 100)::BIGINT AS cents,
           (SELECT count(*) FROM history h
            WHERE h.customer_id = p.customer_id AND (opened_on IS NULL OR opened_on <= p.batch_date)
              AND (is_current OR closed_on > p.batch_date)) AS clean,
           (SELECT count(*) FROM merged_history h
            WHERE h.customer_id = p.customer_id AND (opened_on IS NULL OR opened_on <= p.batch_date)
              AND (is_current OR closed_on > p.batch_date)) AS merged
    FROM placed p
)
SELECT batch_date, sum(placed * clean)::BIGINT AS fact_rows,
       sum(placed * clean * cents)::BIGINT AS revenue_cents,
       sum(placed * (merged - clean))::BIGINT AS extra_fact_rows,
       sum(placed * (merged - clean) * cents)::BIGINT AS extra_cents
FROM copies
GROUP BY batch_date
