"""End-to-end jobs: the batch report run, the dashboard build and table-folder jobs."""
