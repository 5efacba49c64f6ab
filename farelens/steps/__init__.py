"""Individual steps of the report job, for tracing a metric back to the step that produced it."""
