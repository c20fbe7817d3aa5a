"""End-to-end jobs. Each public job takes ``(spark, root, cfg)`` where ``root`` is the
folder holding one dataset per input table, and returns a lazy DataFrame."""
