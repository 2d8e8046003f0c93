"""DataFrame -> DataFrame operators: cleaning, rollup, reports, station analytics and models."""
