"""Constants and defaults shared by all jobs."""

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
VOTE_KINDS = ("cool", "useful", "funny")

# Location grouping keys are not normalized: case and spaces matter, and null and empty are separate groups.
CITY_KEYS = ("state", "city")
AREA_KEYS = ("state", "city", "postal_code")

LATE_TIME = "21:00"
MEDIAN_AND_P95 = (0.5, 0.95)

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

# Change feed column: 1 for an inserted row and -1 for a retracted row.
WEIGHT_COLUMN = "weight"

# One schedule string per weekday; null means no hours for that day.
HOURS_TYPE = "struct<" + ", ".join(f"{day}: string" for day in WEEKDAYS) + ">"
