"""DataFrame operators: cleaning, star construction, order operators, audits, panels, analyses."""
