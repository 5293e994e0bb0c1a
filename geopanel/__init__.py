"""geopanel: Spark jobs for geolocated cumulative time series.

Wide, one-column-per-day feeds of cumulative counts (cases, deaths,
recoveries per reporting location) are reshaped into a location-by-date
panel; everything else -- daily rates, roll-ups, rankings, outcome
ratios, spherical centroids, dispersion trends, map markers, corrections
and streaming upserts -- is a DataFrame-to-DataFrame function over it.
"""

__version__ = "0.1.0"

LOCATION = ("sub_area", "area", "lat", "long")
MEASURES = ("n_cases", "n_deaths", "n_recovered")
RATES = ("n_cases_per_day", "n_deaths_per_day", "n_recovered_per_day")
PANEL_MEASURES = MEASURES + RATES
