"""Named jobs. Each public job takes (spark, data_dir) — the folder holding the
landed tables — and returns a DataFrame; jobs that persist results write them
under a fresh run folder of the session's checkpoint root."""
