"""Default dates for reports and models. Each job also accepts its dates as arguments."""

from datetime import datetime, timezone

# Fixed reference time for age and recency calculations, so that reports are reproducible.
REPORT_TIME = datetime(2024, 3, 15, tzinfo=timezone.utc)

# Models are trained on the three weeks before TRAINING_END and evaluated on the data after it.
TRAINING_START = datetime(2024, 2, 16, tzinfo=timezone.utc)
TRAINING_END = datetime(2024, 3, 8, tzinfo=timezone.utc)
