-- Groups of accounts that share passengers, by passing the lowest id along cards until it settles.
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT member_id, upper(passenger_ic) AS card
    FROM booking_details JOIN bookings USING (booking_id)
    WHERE card NOT IN ('UNKNOWN', '')
), lowest (member_id, group_id) USING KEY (member_id) AS (
    SELECT DISTINCT member_id, member_id FROM bookings
    UNION ALL
    SELECT member_id, min(offered)
    FROM (SELECT card, min(group_id) AS offered
          FROM lowest JOIN uses USING (member_id) GROUP BY card)
    JOIN uses USING (card)
    JOIN recurring.lowest known USING (member_id)
    WHERE offered < known.group_id
    GROUP BY member_id
)
SELECT member_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
