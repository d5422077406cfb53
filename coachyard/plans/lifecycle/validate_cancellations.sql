-- A preview gives the verdicts of the real run.
SELECT * FROM $cancel_trips
