"""Keys and columns of the sales panel, and the default training, holdout and forecast dates."""

from datetime import date

# A series is the sales of one product family at one store.
SERIES_KEYS = ("store_nbr", "family")

# A date can be reported more than once, so the unique id is the tiebreaker within a series.
ROW_ORDER = ("date", "id")

SALES_COLUMNS = ("id", "date", "store_nbr", "family", "sales", "onpromotion")

# Models are fitted on rows before this date and evaluated on rows from this date on.
HOLDOUT_START = date(2017, 8, 1)

# Learned models train on rows from this date on. Older rows are still used for encodings and lag features.
TRAINING_START = date(2016, 1, 1)

# Forecast horizon of the recurring run, which starts the day after the latest uploads.
NEXT_HORIZON_START = date(2017, 9, 29)
HORIZON_DAYS = 16
