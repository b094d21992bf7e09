WITH $rentals, $placed, $keyed,
valued AS (
    SELECT batch_date, complete,
           coalesce(round(total_rental_amount::VARCHAR::DECIMAL(38, 20), 2) * 100, 0)::BIGINT AS cents,
           (SELECT count(*) FROM keyed WHERE resolved AND record_no = r.record_no) AS facts
    FROM rentals r
)
SELECT batch_date, sum(cents)::BIGINT AS delivered_cents,
       sum(if(complete, 0, cents))::BIGINT AS invalid_cents,
       sum(if(complete AND facts = 0, cents, 0))::BIGINT AS unresolved_cents,
       sum(cents * greatest(facts - 1, 0))::BIGINT AS surplus_cents,
       sum(cents * facts)::BIGINT AS loaded_cents
FROM valued
GROUP BY batch_date
