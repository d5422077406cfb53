-- Each person's place in the hierarchy, from all pairs of a person and someone above them.
WITH RECURSIVE staff AS MATERIALIZED (
    SELECT v['staff_id']::BIGINT AS staff_id, v['manager_id']::BIGINT AS manager_id
    FROM $first_sound_records WHERE table_name = 'staffs'
), above AS (
    SELECT staff_id, staff_id AS superior FROM staff
    UNION
    SELECT above.staff_id, manager_id FROM above JOIN staff ON staff.staff_id = superior
), chains AS (
    SELECT above.staff_id, count(*) - 1 AS steps, bool_or(manager_id IS NULL) AS broken,
           max(superior) FILTER (manager_id = superior) AS head_id
    FROM above LEFT JOIN staff ON staff.staff_id = superior
    GROUP BY above.staff_id
), teams AS (
    SELECT superior AS staff_id, count(*) - 1 AS others FROM above GROUP BY superior
)
SELECT staff_id, manager_id,
       CASE WHEN head_id IS NOT NULL THEN 'ROOTED' WHEN broken THEN 'BROKEN'
            ELSE 'CIRCULAR' END AS chain_state,
       head_id, if(head_id IS NULL, NULL, steps)::INT AS depth,
       if(head_id IS NULL, NULL, teams.others) AS team_size
FROM staff JOIN chains USING (staff_id) JOIN teams USING (staff_id)
