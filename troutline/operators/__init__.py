"""DataFrame -> DataFrame building blocks shared by the survey jobs."""
