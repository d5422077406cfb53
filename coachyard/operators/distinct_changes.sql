-- Each insert, update and delete of the change feed, once.
SELECT DISTINCT * FROM trip_changes WHERE trans_action IN ('INSERT', 'UPDATE', 'DELETE')
