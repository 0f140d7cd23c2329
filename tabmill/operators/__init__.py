"""DataFrame operators for cleaning, reshaping, profiling, sampling and evaluating tables."""
