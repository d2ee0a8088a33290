"""Jobs that compose the operators: builds, reports, and every query as a
function of (spark, data_dir)."""
