file_rentals AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(year, '[+-]?\d+') THEN TRY_CAST(year AS INTEGER) END AS year,
        CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(amount AS DOUBLE) END AS amount,
        CASE WHEN regexp_full_match(quantity, '[+-]?\d+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity)
    FROM (
        SELECT file_name, batch_date,
               record ->> '$.rental_id' AS rental_id,
               record ->> '$.customer_id' AS customer_id,
               record ->> '$.car.make' AS make,
               record ->> '$.car.model' AS model,
               record ->> '$.car.year' AS year,
               record ->> '$.rental_period.start_date' AS start_date,
               record ->> '$.rental_period.end_date' AS end_date,
               record ->> '$.rental_location.pickup_location' AS pickup_location,
               record ->> '$.rental_location.dropoff_location' AS dropoff_location,
               record ->> '$.amount' AS amount,
               record ->> '$.quantity' AS quantity
        FROM file_records
    )
)
