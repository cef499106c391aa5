"""Default parameters of the analysis.

Each is a keyword default of the functions that use it, so a caller can move
the cutoff, rank a different number of states or use another total-row code.
"""

from __future__ import annotations

import datetime

# Growth is measured over submissions strictly after this day.
CUTOFF = datetime.date(2021, 6, 7)

# County code of the row that holds a state's total population.
TOTAL_ROW_COUNTY = "000"

# Outcomes are expressed per this many residents.
PER_CAPITA_BASE = 100_000

# Rows shown by a ranking report, and rows kept by the ranking export.
REPORT_K = 10
EXPORT_K = 50

# Marker of a NULL field in delivered text.
NULL_MARKER = "\\N"

# A counter this many times above or below its state's median of the month is an outlier.
OUTLIER_FACTOR = 5

# Days over which daily incidence is averaged.
AVERAGE_DAYS = 7
