"""DataFrame → DataFrame operators: profiling, validation, preprocessing, series,
forecasting, scoring, reports and the skew-safe ordering helpers."""
