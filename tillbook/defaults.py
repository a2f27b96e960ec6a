"""Default arguments shared by all jobs.

Jobs never read the system clock, which keeps runs reproducible. Callers pass ``today`` and
``now``; the CLI defaults them to the current date and time.
"""

from datetime import date, datetime

TODAY = date(2025, 6, 15)
LOAD_TIME = datetime(2025, 6, 23)
SEED = 42
