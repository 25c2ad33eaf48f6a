"""Default periods and thresholds, taken from the standard 2023 report."""

from datetime import date

from cabstand.periods import Period

# Pickup date range for each analysis.
REPORT_YEAR = Period.of("2023-01-01", "2023-12-31")
HIGH_FARE_PERIOD = Period.of("2023-01-01", "2023-01-07")
DURATION_PERIOD = Period.of("2023-01-01", "2023-01-31")
FARE_PER_MILE_PERIOD = Period.of("2023-03-01", "2023-03-31")
ANOMALY_PERIOD = Period.of("2023-06-01", "2023-06-30")

# A day is anomalous if its trip count falls outside these multiples of the daily mean.
LOW_DAY_FACTOR = 0.2
HIGH_DAY_FACTOR = 1.8

# Suspicious fare thresholds (dollars, miles): a high fare on a short trip, or an extreme rate.
HIGH_FARE_THRESHOLD = 50
SHORT_TRIP_MILES = 1
EXTREME_FARE_PER_MILE = 10_000

# Exclusive upper bounds on the distance and duration of a plausible city trip.
MAX_TRIP_MILES = 100
MAX_TRIP_HOURS = 10

# Trip models train on pickups before November and score the rest. The forecast uses its own period.
TRAINING_PERIOD = Period(date.min, date(2023, 10, 31))
SCORING_PERIOD = Period(date(2023, 11, 1), date.max)
FORECAST_HISTORY = Period.of("2023-01-01", "2023-11-30")
FORECAST_DAYS = 14

SAMPLE_SEED = 1
