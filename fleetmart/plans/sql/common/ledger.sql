ledger AS (
    SELECT d.batch_date,
           (SELECT count(*) FROM history WHERE opened_on = d.batch_date) AS versions_opened,
           (SELECT count(*) FROM history WHERE closed_on = d.batch_date) AS versions_closed,
           count(f.rental_id) AS fact_rows,
           coalesce(sum(f.total_rental_amount), 0) AS revenue
    FROM (SELECT batch_date FROM customer_feed UNION SELECT batch_date FROM rental_feed) d
    LEFT JOIN daily_facts f ON f.batch_date = d.batch_date
    GROUP BY d.batch_date
)
