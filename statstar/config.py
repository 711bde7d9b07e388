"""Default parameters of the analyses.

These are only defaults; every operator takes them as arguments.
"""

# Indicator used for changes, gaps and benchmarks (deaths under five per
# 1,000 live births, reported by sex).
MORTALITY_INDICATOR = "HLT_MORT_U5"

# Indicator used for series and snapshots (vaccine coverage, totals only).
COVERAGE_INDICATOR = "IMM_DTP3C"

# Indicator used as a weight (registered live births).
BIRTHS_INDICATOR = "DEM_BIRTHS"

# Latest year of the data and the decade checkpoints that end in it.
LATEST_YEAR = 2024
CHECKPOINT_YEARS = (1994, 2004, 2014, 2024)

# Sex codes: the published total and the two sexes.
TOTAL_SEX = "_T"
FEMALE = "F"
MALE = "M"

# Facts-per-pair threshold below which a country and domain pair is sparse.
SPARSE_THRESHOLD = 10

# Labels of the benchmark status column.
ABOVE = "Above Average"
BELOW = "Below Average"

# Name of the published benchmark view.
BENCHMARK_VIEW = "vw_regional_mortality_benchmark"

# Series shorter than this many observed years give no trend and no outliers.
MIN_SERIES_YEARS = 10

# An observation is an outlier beyond this many typical deviations of its series.
OUTLIER_FACTOR = 10.0

# Year that trends are projected to.
TARGET_YEAR = 2030

# Observations that two indicators must share to be correlated.
MIN_SHARED_OBSERVATIONS = 10

# Income groups from poorest to richest.
INCOME_ORDER = ("Low Income", "Lower Middle Income", "Upper Middle Income", "High Income")
