"""ML jobs on the log: classification, clustering, forecasting, outliers and URL templates."""
