-- The outcome of loading each staged row. Rejections pass to children one step at a time.
WITH RECURSIVE contenders AS MATERIALIZED (
    SELECT row_id, table_name, row_key
    FROM $first_sound_records ANTI JOIN $stored_keys USING (table_name, row_key)
), needs AS MATERIALIZED (
    SELECT c.row_id, p.row_id AS parent_row
    FROM $staged_cells c
    ANTI JOIN $stored_keys s ON s.table_name = c.parent_table AND s.row_key = c.typed
    LEFT JOIN contenders p ON p.table_name = c.parent_table AND p.row_key = c.typed
    WHERE c.parent_table IS NOT NULL AND c.typed IS NOT NULL
), orphans AS (
    SELECT row_id FROM needs WHERE parent_row IS NULL
    UNION
    SELECT needs.row_id FROM needs JOIN orphans ON orphans.row_id = needs.parent_row
)
SELECT row_id, table_name,
       CASE WHEN outcome != 'SOUND' THEN outcome
            WHEN row_id NOT IN (SELECT row_id FROM contenders) THEN 'DUPLICATE_KEY'
            WHEN row_id IN (SELECT row_id FROM orphans) THEN 'NO_PARENT'
            ELSE 'LOADED' END AS outcome
FROM $staged_records
