"""Where the tests find their tables, and the run times that they fix."""

import datetime as dt
import os

# Folder holding sf0.001, sf0.01 and sf0.1; no default on purpose.
DATA_DIR = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_DIR, "sf0.01")
SMALL = os.path.join(DATA_DIR, "sf0.001")

AT = dt.datetime(2026, 1, 15, 8, 30, 0)
AS_OF = dt.date(2026, 1, 1)
