"""Default job parameters.

Jobs never read the system clock, so reruns are deterministic. These values are only keyword
argument defaults; scheduled runs pass their own.
"""

RUN_TIME = "01/02/2026 09:30:00"
RUN_USER = "batch"

# Snapshot time of the exported tables. They exclude feed records at or after this time.
EXPORT_TIME = "15/01/2026"

# The load and yield reports cover one year; the revenue and fare reports cover two.
METRICS_START = "01/01/2025"
REPORTS_START = "01/01/2024"
PERIOD_END = "31/12/2025"

# Train/test cutoff: models are trained on earlier departures and evaluated on the rest.
TRAINING_END = "01/07/2025"

# As-of time for reconstructing the timetable from its history.
HISTORY_AS_OF_TIME = "01/07/2025"
