WITH $rentals, $placed, $keyed, $facts,
updates AS (
    SELECT rental_id, date_trunc('month', start_day)::DATE AS month_start,
           (round(total_rental_amount::VARCHAR::DECIMAL(38, 20), 2) * 100)::BIGINT AS cents
    FROM keyed
    WHERE resolved
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY record_no DESC) = 1
),
entries AS (
    SELECT month_start, cents AS reported,
           if(rental_id IN (SELECT rental_id FROM updates), cents, 0) AS withdrawn,
           0 AS corrected, 0 AS added
    FROM facts
    WHERE month_start IS NOT NULL
    UNION ALL
    SELECT month_start, 0, 0, if(rental_id IN (SELECT rental_id FROM facts), cents, 0),
           if(rental_id IN (SELECT rental_id FROM facts), 0, cents)
    FROM updates
)
SELECT month_start, sum(reported)::BIGINT AS reported_cents, sum(withdrawn)::BIGINT AS withdrawn_cents,
       sum(corrected)::BIGINT AS corrected_cents, sum(added)::BIGINT AS added_cents,
       reported_cents - withdrawn_cents + corrected_cents + added_cents AS restated_cents
FROM entries
GROUP BY month_start
