"""Default parameters shared by the named queries."""

from datetime import date, datetime

# The first minute of the ingestion schedule.
SCHEDULE_START = datetime(2026, 2, 5, 16, 20)

# The date used to calculate ages, fixed so that results are reproducible.
REFERENCE_DATE = date(2026, 2, 5)

# The email provider highlighted in the user report.
PROVIDER = "postbox.example"
