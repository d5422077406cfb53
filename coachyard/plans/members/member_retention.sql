-- Each cohort's bookings, counted anew for every month since its first.
WITH booked AS (
    SELECT member_id, date_trunc('month', booking_date_time)::DATE AS booked_in,
        min(date_trunc('month', booking_date_time)::DATE) OVER (PARTITION BY member_id) AS cohort_month
    FROM bookings
), seen AS (
    SELECT *, date_diff('month', cohort_month, booked_in) AS age,
        unnest(range(date_diff('month', cohort_month, (SELECT max(booked_in) FROM booked)) + 1)) AS n
    FROM booked
)
SELECT cohort_month, n::INT AS months_since, count(DISTINCT member_id) AS cohort_size,
    count(DISTINCT member_id) FILTER (age = n) AS active_members,
    count(*) FILTER (age = n) AS booking_count,
    count(DISTINCT member_id) FILTER (age >= n) AS retained_members,
    active_members / cohort_size AS active_share
FROM seen
GROUP BY cohort_month, n
