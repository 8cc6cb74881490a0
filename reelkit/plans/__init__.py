"""Whole jobs.  Each public function takes ``(spark, base_dir)``, reads the input tables under
``base_dir``, performs the job's writes under the session's shared work folder and returns the
job's result as a DataFrame."""
